WITH run_date AS (SELECT DATE '2026-01-31' AS as_of),
    counted_gifts AS (SELECT * EXCLUDE (update_id) FROM gift_upsert)
SELECT * FROM REBUILD(fct_acceptance_rate)
