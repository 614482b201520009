WITH shares AS (
    SELECT district_no AS district, calendar_year, primary_type,
        (sum(count(*)) OVER (PARTITION BY district_no, calendar_year))::BIGINT AS total,
        count(*) / total AS share
    FROM typed_incidents
    GROUP BY district_no, calendar_year, primary_type
)
SELECT a.district, a.calendar_year, a.total AS count, b.total AS previous_count,
    1 - sum(if(a.primary_type IS NOT DISTINCT FROM b.primary_type, least(a.share, b.share), 0))
        AS drift
FROM shares a
JOIN shares b ON a.district = b.district AND a.calendar_year = b.calendar_year + 1
GROUP BY ALL
