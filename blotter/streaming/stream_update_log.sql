SELECT DISTINCT update_id, published_at, change_kind, id, updated_on FROM incident_updates
