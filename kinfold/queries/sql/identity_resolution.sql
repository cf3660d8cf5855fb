SELECT unified_contact_id, source_system, source_id, email, phone, matched_by FROM resolved_records
