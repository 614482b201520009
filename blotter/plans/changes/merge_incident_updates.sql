SELECT new_date, month, id, case_number, date_text, block, iucr, primary_type, description,
    location_description, arrest, domestic, beat, district, ward, community_area, fbi_code,
    x_coordinate, y_coordinate, incident_year, updated_on, latitude, longitude, location_text
FROM ranked_versions
WHERE precedence = 1 AND NOT deleted
