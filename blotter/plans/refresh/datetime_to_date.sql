SELECT id, date_text, new_date FROM typed_incidents
