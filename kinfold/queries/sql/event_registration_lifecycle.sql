WITH guests AS (
    SELECT * REPLACE (@folded(email) AS email) FROM event_guests WHERE @trimmed(email) <> ''
), happenings AS (
    SELECT event_name, event_date, email, unnest(actions, max_depth := 2) FROM guests
), decisions AS (
    SELECT * FROM happenings WHERE action IN ('checked_in', 'cancelled', 'reinstated')
    QUALIFY row_number() OVER (PARTITION BY event_name, event_date, email ORDER BY
        action <> 'checked_in', action_at DESC NULLS LAST, action_id DESC NULLS LAST, action,
        reason DESC NULLS LAST) = 1
), pooled AS (
    SELECT event_name, event_date, email, min(registered_at) AS registered_at,
           min(list_position(['speaker', 'cohort', 'paid'], guest_type)) AS standing
    FROM guests GROUP BY ALL
)
SELECT event_name, event_date, email, contact_key,
       coalesce(['speaker', 'cohort', 'paid'][standing], 'free') AS registration_type,
       registered_at,
       CASE WHEN action = 'checked_in' THEN 'attended' WHEN action = 'cancelled' THEN 'cancelled'
            WHEN event_date < DATE '2026-06-15' THEN 'no_show' ELSE 'registered' END AS status,
       IF(status = 'cancelled', @utc_day(action_at), NULL) AS cancellation_date,
       IF(status = 'cancelled', reason, NULL) AS cancellation_reason,
       (event_date - cancellation_date)::INT AS days_before_event
FROM pooled LEFT JOIN decisions USING (event_name, event_date, email)
LEFT JOIN dim_contact USING (email)
