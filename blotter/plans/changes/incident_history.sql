WITH states AS (
    SELECT id, updated_at, deleted, if(deleted, NULL, primary_type) AS primary_type,
        if(deleted, NULL, is_arrest) AS arrest
    FROM ranked_versions
    WHERE updated_at IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY id, updated_at)
), starts AS (
    SELECT *
    FROM states
    QUALIFY (deleted, primary_type, arrest) IS DISTINCT FROM
        lag((deleted, primary_type, arrest)) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to, primary_type, arrest
FROM starts
QUALIFY NOT deleted
