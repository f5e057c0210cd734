SELECT company_id,
    sum(if(period LIKE '2024%', cents, 0))::BIGINT AS prior_year_cents,
    sum(if(period BETWEEN '2024-08' AND '2024-10', cents, 0))::BIGINT AS prior_run_up_cents,
    sum(if(period BETWEEN '2024-10' AND '2024-12', cents, 0))::BIGINT AS prior_q4_cents,
    sum(if(period BETWEEN '2025-08' AND '2025-10', cents, 0))::BIGINT AS run_up_cents,
    CASE WHEN prior_year_cents > 0 THEN prior_q4_cents / prior_year_cents END AS prior_q4_share,
    CASE WHEN prior_run_up_cents > 0 THEN run_up_cents * (prior_q4_cents / prior_run_up_cents) END
        AS projected_q4_cents,
    prior_q4_cents > 0 AND run_up_cents < prior_run_up_cents AS is_behind
FROM (SELECT *, strftime(accepted_date, '%Y-%m') AS period FROM judged_gifts)
WHERE is_booked AND company_id IS NOT NULL AND year(accepted_date) IN (2024, 2025)
GROUP BY company_id
