SELECT zoom::INT AS zoom, floor(2 ** zoom * (longitude + 180) / 360)::INT AS tile_x,
    floor(2 ** zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2)::INT AS tile_y, count(*) AS count
FROM (
    SELECT longitude, radians(latitude) AS p, unnest(range(10, 17)) AS zoom
    FROM incidents
    WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
)
GROUP BY ALL
