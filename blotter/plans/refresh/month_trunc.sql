SELECT id, date_text, month FROM typed_incidents
