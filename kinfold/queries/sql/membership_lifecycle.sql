SELECT internal_customer_id, has['Plus_Membership_Type'] AS membership_type,
       @strict_date(has['Plus_Membership_Start_Date']) AS start_date,
       @strict_date(has['Plus_Membership_Expiry_Date']) AS expiry_date,
       (expiry_date - DATE '2026-06-15')::INT AS days_to_expiry,
       CASE WHEN has['Plus_Cancellation_State'] <> '' AND days_to_expiry > 0
                THEN 'active_cancelling'
            WHEN days_to_expiry < 0 THEN 'churned' ELSE 'active' END AS status
FROM mail_attribute_maps WHERE membership_type <> ''
