SELECT company_id,
    count(*) AS gifts_sent,
    count(accepted_at) AS gifts_accepted,
    count(*) FILTER (is_matured) AS matured_sent,
    count(accepted_at) FILTER (is_matured) AS matured_accepted,
    matured_accepted / nullif(matured_sent, 0) AS matured_rate
FROM judged_gifts
GROUP BY company_id
