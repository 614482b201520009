WITH items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY street_block, month) AS basket, category
    FROM typed_incidents
    WHERE street_block IS NOT NULL AND month IS NOT NULL AND category IS NOT NULL
), antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY members) AS with_antecedent
    FROM (
        SELECT basket, list_sort(list_distinct([a.category, b.category])) AS members
        FROM items a
        JOIN items b USING (basket)
        WHERE a.category <= b.category
    )
), consequents AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS with_consequent, max(basket) OVER () AS total
    FROM items
)
SELECT array_to_string(members, '|') AS antecedent, category AS consequent, count(*) AS baskets,
    baskets / with_antecedent AS confidence, confidence * total / with_consequent AS lift
FROM antecedents
JOIN consequents USING (basket)
WHERE NOT list_contains(members, category)
GROUP BY members, category, with_antecedent, with_consequent, total
HAVING count(*) >= greatest(2, total / 2000)
