SELECT id, case_number, date_text, block, iucr, primary_type, description, location_description,
    arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate,
    incident_year, updated_on, latitude, longitude, location_text,
    CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d ..')
        THEN occurred_at END AS "timestamp"
FROM typed_incidents
