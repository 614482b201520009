SELECT window_start, district_no AS district, count(*) AS count,
    count(*) FILTER (offense_group = 'violent') AS violent
FROM (SELECT *, new_date - unnest(range(7))::INT AS window_start FROM typed_updates)
LEFT JOIN offense_codes ON offense_codes.iucr = offense_code
WHERE change_kind = 'insert' AND new_date IS NOT NULL
GROUP BY ALL
