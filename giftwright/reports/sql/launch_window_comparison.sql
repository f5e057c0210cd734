SELECT sender_segment, count(launch) AS launch_senders, count(control) AS control_senders,
    avg(launch) AS launch_mean_usd, avg(control) AS control_mean_usd,
    avg(launch) - avg(control) AS lift_usd,
    sqrt(var_samp(launch) / count(launch) + var_samp(control) / count(control))
        AS standard_error_usd
FROM (
    SELECT sender_segment, if(year(first_active_at) = 2025, gmv_first_180d_usd, NULL) AS launch,
        if(year(first_active_at) = 2024, gmv_first_180d_usd, NULL) AS control
    FROM fct_sender_ltv
    WHERE first_active_at::DATE BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
        AND gmv_first_180d_usd IS NOT NULL
)
GROUP BY sender_segment
