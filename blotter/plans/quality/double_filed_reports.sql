WITH reports AS (
    SELECT DISTINCT case_number, street_block AS block, offense_code AS iucr, occurred_at
    FROM typed_incidents
)
SELECT a.case_number, block, iucr, a.occurred_at,
    first(b.case_number ORDER BY b.occurred_at, b.case_number) AS first_case_number,
    max(date_diff('second', b.occurred_at, a.occurred_at)) AS gap_seconds
FROM reports a
JOIN reports b USING (block, iucr)
WHERE a.case_number <> b.case_number
    AND date_diff('second', b.occurred_at, a.occurred_at) BETWEEN 0 AND 900
    AND (b.occurred_at < a.occurred_at OR b.case_number < a.case_number)
GROUP BY ALL
