SELECT contact_key,
       CASE WHEN email IN (
                SELECT email FROM app_export_load JOIN export_records USING (file_id, record_no)
                WHERE cells['unsubscribe'] ILIKE 'true') THEN 'app_unsubscribed'
            WHEN email IN (
                SELECT email FROM sales_activities JOIN crm_contacts_latest USING (crm_contact_id)
                WHERE outcome = 'do_not_contact') THEN 'do_not_contact'
            WHEN email_reachability = 'unsubscribed' THEN 'mail_unsubscribed'
            WHEN email LIKE '%@ourdesk.invalid' THEN 'staff'
       END AS opt_out_reason
FROM dim_contact JOIN contact_subscriptions USING (contact_key)
EXCEPT SELECT contact_key, NULL FROM dim_contact
