WITH attended AS (
    SELECT *, concat(franchise, ' ', edition) AS title,
           bool_or(is_paid) OVER (PARTITION BY contact_key, franchise, edition) AS edition_paid
    FROM event_participation WHERE event_format <> 'program'
    UNION ALL BY NAME
    SELECT contact_key, franchise AS program_name FROM event_participation
    WHERE event_format = 'program'
)
SELECT contact_key, count(*) FILTER (is_paid) AS paid_event_tickets,
       count(*) FILTER (NOT is_paid) AS free_event_registrations,
       @listed(franchise) AS event_franchises, min(edition) AS first_event_year,
       max(edition) AS last_event_year,
       count(DISTINCT edition) FILTER (is_paid) AS years_as_paid_attendee,
       @money(net_revenue) AS event_revenue, @money(refund_amount) AS event_refunds,
       @listed(IF(edition_paid, title, NULL)) AS paid_event_names,
       @listed(IF(edition_paid, NULL, title)) AS registered_event_names,
       count(DISTINCT title) AS events_engaged, count(program_name) AS programs_joined,
       @listed(program_name) AS program_franchises
FROM attended WHERE contact_key IS NOT NULL GROUP BY contact_key
