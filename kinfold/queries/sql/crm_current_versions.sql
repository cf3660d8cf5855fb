SELECT * FROM crm_versions
QUALIFY NOT archived AND row_number() OVER (
    PARTITION BY feed, object_id
    ORDER BY modified_at DESC NULLS LAST, fetched_at DESC, fetch_id DESC) = 1
