WITH steps AS (
    SELECT sender_segment, earlier || '_to_' || later AS step, count(*) AS entered,
        count(later_at) AS completed,
        list_sort(list(date_sub('second', earlier_at, later_at)) FILTER (later_at >= earlier_at
            AND TIMESTAMP '2025-12-31 23:59:59' NOT IN (earlier_at, later_at))) AS waits
    FROM gift_steps
    WHERE is_matured AND earlier_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), completed / entered AS conversion, coalesce(len(waits), 0) AS timed,
    waits[(50 * timed + 99) // 100] AS p50_seconds, waits[(90 * timed + 99) // 100] AS p90_seconds,
    waits[(99 * timed + 99) // 100] AS p99_seconds
FROM steps
