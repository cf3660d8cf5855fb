WITH periods AS (
    SELECT DISTINCT * EXCLUDE (period_id) FROM career_periods
    WHERE NOT coalesce(end_date < start_date, false)
), jobs AS (
    SELECT *, end_date IS NULL OR end_date > DATE '2026-06-15' AS running,
           title ILIKE '%founder%' AND title NOT ILIKE '%office%' AS founded,
           company_uuid IN (
               SELECT company_uuid FROM company_records
               WHERE kind = 'exit' AND status = 'completed' AND exit_type IN ('acquisition', 'ipo')
           ) AS exited
    FROM periods WHERE kind = 'job' AND start_date <= DATE '2026-06-15'
), worked AS (
    SELECT person_uuid,
           sum(IF(running, DATE '2026-06-15', end_date) - start_date)::DOUBLE / 365.25
               AS years_experience,
           date_diff('month', max(start_date) FILTER (running), DATE '2026-06-15')::INT
               AS months_in_role,
           list(organisation) FILTER (NOT running) AS employers,
           count(DISTINCT company_uuid) FILTER (founded) AS ventures,
           count(DISTINCT company_uuid) FILTER (founded AND exited) AS exits
    FROM jobs GROUP BY person_uuid
), studied AS (
    SELECT person_uuid, year(max(end_date))::INT AS graduation_year,
           min(list_position([
               regexp_matches(replace(lower(title), '.', ''), pattern)
               FOR pattern IN ['^phd', '^mba', '^m', '^ca$', '^b']], true)) AS degree
    FROM periods WHERE kind = 'study' AND end_date <= DATE '2026-06-15' GROUP BY person_uuid
)
SELECT person_uuid, years_experience, months_in_role,
       coalesce(list_sort(list_distinct(employers)), []) AS previous_companies,
       coalesce(ventures, 0) AS ventures_founded, coalesce(exits, 0) AS exits_count,
       ['PhD', 'MBA', 'Masters', 'CA', 'Bachelors'][degree] AS highest_degree, graduation_year
FROM people_profiles LEFT JOIN worked USING (person_uuid) LEFT JOIN studied USING (person_uuid)
