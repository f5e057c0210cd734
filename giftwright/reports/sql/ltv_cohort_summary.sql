SELECT date_trunc('month', first_active_at)::DATE AS cohort_month, sender_segment,
    count(*) AS sender_count, median(gmv_lifetime_usd) AS median_lifetime_usd,
    avg(gmv_lifetime_usd) AS mean_lifetime_usd, count(gmv_first_180d_usd) AS senders_with_180d,
    median(gmv_first_180d_usd) AS median_first_180d_usd,
    avg(gmv_first_180d_usd) AS mean_first_180d_usd
FROM fct_sender_ltv
WHERE first_active_at IS NOT NULL
GROUP BY ALL
