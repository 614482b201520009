SELECT primary_type, len(delays) AS reports, delays[(50 * reports + 99) // 100] AS p50,
    delays[(90 * reports + 99) // 100] AS p90, delays[(99 * reports + 99) // 100] AS p99,
    delays[-1] AS longest
FROM (
    SELECT primary_type,
        list_sort(list(date_diff('second', occurred_at, date_trunc('second', published_at))))
            AS delays
    FROM typed_updates
    WHERE change_kind = 'insert' AND occurred_at IS NOT NULL
    GROUP BY ALL
)
