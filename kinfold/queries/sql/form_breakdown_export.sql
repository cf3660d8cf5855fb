SELECT source_system, form_name, form_category, @name_edition(form_name) AS name_edition,
       count(*) AS submissions,
       (sum(count(*)) OVER (PARTITION BY form_category))::BIGINT AS category_submissions
FROM all_submissions GROUP BY source_system, form_name, form_category
