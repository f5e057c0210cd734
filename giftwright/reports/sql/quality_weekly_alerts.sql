WITH cases (issue, instant) AS (
    SELECT 'lifecycle_anomaly', sent_at FROM stg_gifts WHERE has_lifecycle_anomaly
    UNION ALL SELECT 'censored', sent_at FROM stg_gifts WHERE is_lifecycle_censored
    UNION ALL
    SELECT 'amount_mismatch', sent_at FROM stg_gifts SEMI JOIN amount_consistency USING (gift_id)
    UNION ALL
    SELECT 'late_signup', first_active_at FROM signup_integrity WHERE days_late IS NOT NULL
), weeks AS (
    SELECT issue, date_trunc('week', instant)::DATE AS week_start, count(*) AS issue_count
    FROM cases
    WHERE instant IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.issue_count, 0) AS previous_count,
    this.issue_count > previous_count AS is_alert
FROM weeks this
LEFT JOIN weeks earlier ON earlier.issue = this.issue AND earlier.week_start = this.week_start - 7
