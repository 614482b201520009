SELECT if(grouping(new_date) = 1, 'category', 'daily') AS mart, primary_type, new_date,
    count(*) AS count
FROM ranked_versions
WHERE precedence = 1 AND NOT deleted
GROUP BY GROUPING SETS ((primary_type), (new_date))
