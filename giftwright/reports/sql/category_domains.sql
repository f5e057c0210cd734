WITH seen (column_name, label) AS (
    SELECT 'plan_type', plan_type FROM stg_companies
    UNION ALL SELECT 'industry', industry FROM stg_companies
    UNION ALL SELECT 'gift_type', gift_type FROM stg_gift_batches
    UNION ALL SELECT 'category', category FROM stg_products
)
SELECT column_name, label, count(*) AS row_count,
    CASE column_name
        WHEN 'plan_type' THEN (label IN ('starter', 'pro', 'team')) IS TRUE
        WHEN 'industry' THEN (label IN ('technology', 'financial_services', 'healthcare', 'retail',
            'professional_services', 'manufacturing', 'education', 'media')) IS TRUE
        WHEN 'gift_type' THEN (label IN ('specific_gift', 'gift_of_choice', 'collection')) IS TRUE
    END AS is_expected
FROM seen
GROUP BY column_name, label
