SELECT gift_id,
    CASE sign(final_amount_cents)
        WHEN -1 THEN 'amount_negative' WHEN 0 THEN 'accepted_without_charge'
        WHEN 1 THEN 'charged_without_acceptance' ELSE 'amount_missing' END AS violation,
    was_accepted, final_amount_cents, count(*) AS copies
FROM stg_gifts
WHERE sign(final_amount_cents) IS DISTINCT FROM was_accepted::INT
GROUP BY ALL
