SELECT id, date_text, occurred_at FROM typed_incidents
