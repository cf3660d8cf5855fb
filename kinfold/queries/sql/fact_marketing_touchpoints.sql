SELECT delivery_id, contact_key, d.* EXCLUDE (delivery_id, internal_customer_id)
FROM flagged_deliveries d
LEFT JOIN identity_resolution ON source_system = 'mail' AND source_id = internal_customer_id
LEFT JOIN dim_contact USING (unified_contact_id)
