SELECT district_no AS district, primary_type,
    count(*) FILTER (new_date BETWEEN '2022-10-25' AND '2022-10-31') AS last_7,
    count(*) FILTER (new_date BETWEEN '2022-10-18' AND '2022-10-24') AS prior_7,
    count(*) FILTER (new_date BETWEEN '2022-10-04' AND '2022-10-31') AS last_28,
    count(*) FILTER (new_date BETWEEN '2022-09-06' AND '2022-10-03') AS prior_28,
    count(*) FILTER (new_date BETWEEN '2022-01-01' AND '2022-10-31') AS year_to_date,
    count(*) FILTER (new_date BETWEEN '2021-01-01' AND '2021-10-31') AS prior_year_to_date
FROM typed_incidents
GROUP BY ALL
HAVING year_to_date + prior_year_to_date > 0
