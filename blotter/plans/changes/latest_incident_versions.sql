SELECT id, case_number, date_text, block, iucr, primary_type, description, location_description,
    arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate,
    incident_year, updated_on, latitude, longitude, location_text,
    count(*) OVER (PARTITION BY id) AS source_rows
FROM ranked_versions
WHERE update_id IS NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY id)
