SELECT update_id, month, id, case_number, primary_type
FROM typed_updates
WHERE change_kind = 'insert'
