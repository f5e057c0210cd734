WITH outcomes AS (
    SELECT batch.batch_id, account.company_id, count(gift_id) AS gifts_in_batch,
        count(opened_at) AS gifts_opened, count(accepted_at) AS gifts_accepted,
        sum(if(is_booked, cents, 0))::BIGINT AS gmv_cents, count(*) FILTER (is_matured) AS matured,
        count(accepted_at) FILTER (is_matured) AS accepted
    FROM gift_batches batch
    LEFT JOIN users person ON person.user_id = batch.sender_user_id
    LEFT JOIN companies account ON account.company_id = person.company_id
    LEFT JOIN judged_gifts gift ON gift.batch_id = batch.batch_id
    GROUP BY ALL
)
SELECT * EXCLUDE (matured, accepted), accepted / nullif(matured, 0) AS acceptance_rate,
    CASE WHEN company_id IS NOT NULL
        THEN sum(accepted) OVER siblings / nullif(sum(matured) OVER siblings, 0)
    END AS other_batches_rate
FROM outcomes
WINDOW siblings AS (PARTITION BY company_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
