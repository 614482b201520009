SELECT id, case_number, occurred_at, updated_at, month, block, offense_code AS iucr, primary_type,
    description, location_description, is_arrest AS arrest, is_domestic AS domestic,
    beat_no AS beat, district_no AS district, ward_no AS ward, area_no AS community_area, fbi_code,
    x, y, incident_year, latitude, longitude
FROM typed_incidents
