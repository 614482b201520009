SELECT calendar_year, primary_type, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY calendar_year) AS share,
    (rank() OVER (PARTITION BY calendar_year ORDER BY count(*) DESC))::INT AS category_rank
FROM typed_incidents
WHERE calendar_year IS NOT NULL
GROUP BY calendar_year, primary_type
