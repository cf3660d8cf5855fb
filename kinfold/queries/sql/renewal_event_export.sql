WITH happenings (contact_key, event_name, event_date, paid_until, after_lapse) AS (
    SELECT b.contact_key, 'plus_renewed', b.bought_on, b.paid_until, a.lapsed
    FROM membership_purchases a
    JOIN membership_purchases b ON a.contact_key = b.contact_key AND a.next_on = b.bought_on
    UNION ALL
    SELECT contact_key, 'plus_expired', paid_until, paid_until, false
    FROM membership_purchases WHERE lapsed
)
SELECT contact_key, event_name, event_date, email, paid_until, after_lapse,
       contact_key NOT IN (SELECT contact_key FROM contact_opt_outs) AS is_exported
FROM happenings JOIN dim_contact USING (contact_key)
