SELECT event_name, event_date, count(*) AS registrations,
       count(*) FILTER (registration_type = 'paid') AS paid,
       count(*) FILTER (registration_type = 'free') AS free,
       count(*) FILTER (registration_type = 'speaker') AS speakers,
       count(*) FILTER (status = 'cancelled') AS cancelled, registrations - cancelled AS expected,
       count(*) FILTER (status = 'attended') AS attended,
       count(*) FILTER (status = 'no_show') AS no_shows,
       100 * cancelled / registrations AS cancellation_pct,
       IF(event_date < DATE '2026-06-15', 100 * attended / nullif(expected, 0), NULL)
           AS attendance_pct,
       100 - attendance_pct AS no_show_pct, avg(days_before_event) AS avg_days_before_event
FROM event_registration_lifecycle GROUP BY event_name, event_date
