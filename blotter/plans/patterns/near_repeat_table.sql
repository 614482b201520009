WITH reports AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, category, new_date, x, y FROM typed_incidents
)
SELECT a.category AS primary_type,
    ceil(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) / 250)::INT AS distance_band, days_apart,
    count(*) AS pairs
FROM (SELECT *, unnest(range(15))::INT AS days_apart FROM reports) a
JOIN reports b ON a.category = b.category AND b.new_date = a.new_date + days_apart
WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000000 AND (days_apart > 0 OR a.row_no < b.row_no)
GROUP BY ALL
