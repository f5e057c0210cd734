SELECT gift_id,
    COLUMNS('^(opened|accepted|shipped|delivered)_at$')
        IS NOT DISTINCT FROM TIMESTAMP '2025-12-31 23:59:59' AS '\1_is_pending',
    is_lifecycle_censored
FROM stg_gifts
