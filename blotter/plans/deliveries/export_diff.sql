WITH latest AS (
    SELECT *
    FROM typed_records
    WHERE fault IS NULL AND id IS NOT NULL AND (folder = 'resend' OR folder = 'landing'
        AND file_year IN (
            SELECT try_cast(regexp_extract(file_name, 'incidents_(\d{4})', 1) AS INT)
            FROM landing_lines
            WHERE regexp_full_match(file_name, 'resend/[^/]*\.csv')))
    QUALIFY row_number() OVER (PARTITION BY folder, id ORDER BY
        updated_at DESC, case_number DESC, date_text DESC, block DESC, iucr DESC, primary_type DESC,
        description DESC, location_description DESC, arrest DESC, domestic DESC, beat DESC,
        district DESC, ward DESC, community_area DESC, fbi_code DESC, x_coordinate DESC,
        y_coordinate DESC, incident_year DESC, updated_on DESC, latitude DESC, longitude DESC,
        location_text DESC) = 1
)
SELECT id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        if(a.case_number IS DISTINCT FROM b.case_number, 'case_number', NULL),
        if(a.date_text IS DISTINCT FROM b.date_text, 'date_text', NULL),
        if(a.block IS DISTINCT FROM b.block, 'block', NULL),
        if(a.iucr IS DISTINCT FROM b.iucr, 'iucr', NULL),
        if(a.primary_type IS DISTINCT FROM b.primary_type, 'primary_type', NULL),
        if(a.description IS DISTINCT FROM b.description, 'description', NULL),
        if(a.location_description IS DISTINCT FROM b.location_description,
            'location_description', NULL),
        if(a.arrest IS DISTINCT FROM b.arrest, 'arrest', NULL),
        if(a.domestic IS DISTINCT FROM b.domestic, 'domestic', NULL),
        if(a.beat IS DISTINCT FROM b.beat, 'beat', NULL),
        if(a.district IS DISTINCT FROM b.district, 'district', NULL),
        if(a.ward IS DISTINCT FROM b.ward, 'ward', NULL),
        if(a.community_area IS DISTINCT FROM b.community_area, 'community_area', NULL),
        if(a.fbi_code IS DISTINCT FROM b.fbi_code, 'fbi_code', NULL),
        if(a.x_coordinate IS DISTINCT FROM b.x_coordinate, 'x_coordinate', NULL),
        if(a.y_coordinate IS DISTINCT FROM b.y_coordinate, 'y_coordinate', NULL),
        if(a.incident_year IS DISTINCT FROM b.incident_year, 'incident_year', NULL),
        if(a.updated_on IS DISTINCT FROM b.updated_on, 'updated_on', NULL),
        if(a.latitude IS DISTINCT FROM b.latitude, 'latitude', NULL),
        if(a.longitude IS DISTINCT FROM b.longitude, 'longitude', NULL),
        if(a.location_text IS DISTINCT FROM b.location_text, 'location_text', NULL)
    ) END AS changed_columns
FROM (SELECT * FROM latest WHERE folder = 'landing') a
FULL JOIN (SELECT * FROM latest WHERE folder = 'resend') b USING (id)
WHERE changed_columns IS DISTINCT FROM ''
