SELECT incident_year::INT AS shard_year, id,
    nullif(
        COLUMNS(* EXCLUDE (id, incident_year, updated_on, latitude, longitude, location_text)), ''),
    incident_year, nullif(updated_on, '') AS updated_on, latitude, longitude,
    nullif(location_text, '') AS location_text
FROM incidents
WHERE incident_year BETWEEN 2001 AND 2022
