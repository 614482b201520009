WITH files AS (
    SELECT DISTINCT file_name,
        try_cast(regexp_extract(file_name, 'incidents_(\d{4})', 1) AS INT) AS file_year,
        CASE WHEN regexp_full_match(file_name, 'landing/[^/]*\.csv') THEN 0
            WHEN regexp_full_match(file_name, 'resend/[^/]*\.csv') THEN 1
            WHEN regexp_full_match(file_name, 'landing/[^/]*\.csv\.tmp') THEN 2 END AS delivery
    FROM landing_lines
), measures AS (
    UNPIVOT (
        SELECT delivery, files.file_year, count(line_no) AS records, count(x) AS located,
            count(*) FILTER (is_arrest) AS arrests, count(DISTINCT new_date) AS days
        FROM files
        LEFT JOIN (FROM typed_uploads WHERE fault IS NULL) USING (file_name)
        GROUP BY delivery, files.file_year
    ) ON records, located, arrests, days INTO NAME measure VALUE n
), offered AS (
    SELECT file_year, measure, coalesce(max(n) FILTER (delivery = 0), 0) AS state_0,
        max(n) FILTER (delivery = 1) AS offer_1, max(n) FILTER (delivery = 2) AS offer_2
    FROM measures
    GROUP BY ALL
), first_gate AS (
    SELECT *, 5 * abs(offer_1 - state_0) > greatest(25, state_0) AS jump_1,
        NOT bool_or(jump_1) OVER () AS passed_1,
        coalesce(if(passed_1, offer_1, NULL), state_0) AS state_1
    FROM offered
), second_gate AS (
    SELECT *, 5 * abs(offer_2 - state_1) > greatest(25, state_1) AS jump_2,
        NOT bool_or(jump_2) OVER () AS passed_2,
        coalesce(if(passed_2, offer_2, NULL), state_1) AS state_2
    FROM first_gate
)
SELECT 1 AS delivery, file_year, measure, state_0 AS before_value, offer_1 AS delivered_value,
    jump_1 AS jump, passed_1 AS published, state_1 AS after_value,
    (SELECT sum(state_1) FROM second_gate WHERE measure = 'records')::BIGINT AS mart_total
FROM second_gate
WHERE offer_1 IS NOT NULL
UNION ALL
SELECT 2, file_year, measure, state_1, offer_2, jump_2, passed_2, state_2,
    (SELECT sum(state_2) FROM second_gate WHERE measure = 'records')::BIGINT
FROM second_gate
WHERE offer_2 IS NOT NULL
