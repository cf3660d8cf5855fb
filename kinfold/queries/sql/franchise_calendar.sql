SELECT franchise, edition, min(interaction_date) AS edition_date,
       (SELECT min(interaction_date) FROM event_participation later
        WHERE later.is_paid AND later.franchise = e.franchise AND later.edition > e.edition
       ) AS next_edition_date
FROM event_participation e WHERE is_paid AND edition IS NOT NULL GROUP BY franchise, edition
