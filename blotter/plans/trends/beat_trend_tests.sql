WITH series AS (
    SELECT beat_no, year, count(*) FILTER (calendar_year = year) AS n, count(*) AS total
    FROM (SELECT beat_no, calendar_year, unnest(range(2001, 2023)) AS year FROM typed_incidents)
    WHERE calendar_year BETWEEN 2001 AND 2022
    GROUP BY ALL
)
SELECT beat_no AS beat, a.total AS count, sum(sign(b.n - a.n))::INT AS kendall_s,
    median((b.n - a.n) / (b.year - a.year)) AS sen_slope
FROM series a
JOIN series b USING (beat_no)
WHERE a.year < b.year
GROUP BY ALL
