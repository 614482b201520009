SELECT id, update_id, case_number, primary_type, arrest, new_date
FROM typed_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
    AND change_kind <> 'delete'
