SELECT unified_contact_id, primary_email, first_name, last_name, source_count, found_in_systems,
       row_number() OVER (ORDER BY source_count DESC, unified_contact_id)::INT AS merge_rank
FROM unified_contacts WHERE source_count >= 3 QUALIFY merge_rank <= 100
