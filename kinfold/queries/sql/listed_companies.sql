SELECT company_uuid, priority_tier FROM company_records
WHERE kind = 'listing' AND added_on <= DATE '2026-06-15'
  AND (removed_on IS NULL OR removed_on > DATE '2026-06-15')
