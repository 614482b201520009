WITH reports AS (
    SELECT district_no, street_block, primary_type, location_description,
        count(primary_type) OVER (PARTITION BY district_no, street_block, primary_type) AS of_type,
        count(location_description)
            OVER (PARTITION BY district_no, street_block, location_description) AS of_place
    FROM typed_incidents
    WHERE district_no IS NOT NULL AND street_block IS NOT NULL
)
SELECT district_no AS district,
    (row_number() OVER (PARTITION BY district_no ORDER BY count(*) DESC, street_block))::INT
        AS block_rank,
    street_block AS block, count(*) AS count,
    first(primary_type ORDER BY of_type DESC, primary_type) AS top_type,
    first(location_description ORDER BY of_place DESC, location_description) AS top_place
FROM reports
GROUP BY district_no, street_block
QUALIFY block_rank <= 10
