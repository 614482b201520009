-- Every version of every report; the one with the lowest precedence number wins.
SELECT *,
    coalesce(change_kind = 'delete', false) AS deleted,
    row_number() OVER (PARTITION BY id ORDER BY
        updated_at DESC, update_id DESC, case_number DESC, date_text DESC, block DESC, iucr DESC,
        primary_type DESC, description DESC, location_description DESC, arrest DESC, domestic DESC,
        beat DESC, district DESC, ward DESC, community_area DESC, fbi_code DESC, x_coordinate DESC,
        y_coordinate DESC, incident_year DESC, updated_on DESC, latitude DESC, longitude DESC,
        location_text DESC) AS precedence
FROM (SELECT * FROM typed_incidents UNION ALL BY NAME SELECT * FROM typed_updates)
WHERE id IS NOT NULL
