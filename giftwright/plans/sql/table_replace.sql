WITH run_date AS (SELECT DATE '2025-06-30' AS as_of)
SELECT * FROM REBUILD(fct_acceptance_rate)
