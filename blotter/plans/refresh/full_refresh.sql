SELECT if(grouping(new_date) = 1, 'category', 'daily') AS mart, primary_type, new_date,
    count(*) AS count
FROM typed_records
WHERE folder = 'landing'
GROUP BY GROUPING SETS ((primary_type), (new_date))
