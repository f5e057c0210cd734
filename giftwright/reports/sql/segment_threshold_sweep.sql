WITH accounts AS (
    SELECT *, sender_segment = 'mass_outreach' AS is_mass
    FROM segment_rule_audit
    JOIN company_gmv_pareto USING (company_id)
), grid AS (
    SELECT *, unnest([10, 20, 30])::BIGINT AS max_rate_percent
    FROM (SELECT *, unnest([25, 50, 100])::BIGINT AS bulk_median
        FROM (SELECT unnest([50, 100, 200])::BIGINT AS min_gifts))
)
SELECT grid.*, count(company_id) AS mass_companies,
    coalesce(sum(gifts_sent), 0)::BIGINT AS mass_gifts,
    coalesce(sum(gmv_cents), 0)::BIGINT AS mass_gmv_cents,
    count(*) FILTER (NOT is_mass) AS companies_gained,
    (SELECT count(*) FROM accounts WHERE is_mass) - count(*) FILTER (is_mass) AS companies_lost
FROM grid
LEFT JOIN accounts ON gifts_sent >= min_gifts AND (median_gifts_per_batch >= bulk_median
    OR 100 * matured_accepted <= max_rate_percent * nullif(matured_sent, 0))
GROUP BY min_gifts, bulk_median, max_rate_percent
