WITH judged AS (
    SELECT unified_contact_id, email,
           CASE WHEN crm_lifecycle_stage IN (
                        'marketingqualifiedlead', 'salesqualifiedlead', 'opportunity', 'customer')
                    THEN 'qualified_lead'
                WHEN plus_expiry_date >= DATE '2026-06-15' THEN 'member'
                WHEN r.company_uuid IN (SELECT company_uuid FROM listed_companies)
                    THEN 'target_account'
                WHEN email IN (
                    SELECT email
                    FROM sales_activities JOIN crm_contacts_latest USING (crm_contact_id)
                    WHERE activity_type IN ('email', 'call', 'meeting')
                      AND @day_key(occurred_at) BETWEEN 20240615 AND 20260615) THEN 'sales_touch'
           END AS reason
    FROM wide_contacts JOIN company_resolution r USING (contact_key)
    ANTI JOIN contact_opt_outs USING (contact_key)
)
SELECT * FROM judged WHERE reason IS NOT NULL
