WITH busy AS (
    SELECT date_trunc('month', accepted_date)::DATE AS month_start, sender_segment,
        sum(cents) AS cents
    FROM labelled_gifts
    WHERE is_booked AND accepted_at != TIMESTAMP '2025-12-31 23:59:59'
        AND accepted_date <= DATE '2025-12-31'
    GROUP BY ALL
), every_month AS (
    SELECT unnest(generate_series(min(month_start), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE,
        sender_segment, 0
    FROM busy
    GROUP BY sender_segment
), months AS (
    SELECT month_start, sender_segment, sum(cents)::BIGINT AS gmv_cents
    FROM (SELECT * FROM busy UNION ALL SELECT * FROM every_month)
    GROUP BY ALL
), trended AS (
    SELECT *, (
            sum(gmv_cents) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + (lag(gmv_cents, 6) OVER in_order + lead(gmv_cents, 6) OVER in_order) / 2
        ) / 12 AS trend_cents
    FROM months
    WINDOW in_order AS (PARTITION BY sender_segment ORDER BY month_start)
), indexed AS (
    SELECT *, avg(if(trend_cents > 0, gmv_cents / trend_cents, NULL)) OVER season AS season_index,
        count(*) FILTER (trend_cents > 0) OVER season AS season_ratios
    FROM trended
    WINDOW season AS (PARTITION BY sender_segment, month(month_start))
)
SELECT *, if(season_index > 0, gmv_cents / season_index, NULL) AS adjusted_cents FROM indexed
