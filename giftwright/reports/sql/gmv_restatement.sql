WITH published AS (
    SELECT struct_pack(accepted_date, sender_segment, plan_type, industry, is_international,
        is_swag, gift_type) AS cell, gifts_accepted AS old_gifts, gmv_cents AS old_gmv_cents
    FROM fct_gmv_daily
), restated AS (
    SELECT struct_pack(accepted_date, sender_segment, plan_type, industry, is_international,
        is_swag, gift_type) AS cell, gifts_accepted AS new_gifts, gmv_cents AS new_gmv_cents
    FROM gmv_daily_incremental
)
SELECT unnest(cell),
    if(old_gifts IS NULL, 'added', if(new_gifts IS NULL, 'removed', 'changed')) AS change_kind,
    old_gifts, new_gifts, old_gmv_cents, new_gmv_cents,
    coalesce(new_gmv_cents, 0) - coalesce(old_gmv_cents, 0) AS delta_cents
FROM published
FULL JOIN restated USING (cell)
WHERE old_gifts IS DISTINCT FROM new_gifts OR old_gmv_cents IS DISTINCT FROM new_gmv_cents
