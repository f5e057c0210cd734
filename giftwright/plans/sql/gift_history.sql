WITH starts AS (
    SELECT *
    FROM (
        SELECT DISTINCT gift_id, update_id, exported_at,
            struct_pack(batch_id, product_id, recipient_email, sent_at, opened_at, accepted_at,
                shipped_at, delivered_at, final_amount_cents, was_swapped) AS state
        FROM gift_versions
    )
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY gift_id ORDER BY update_id NULLS FIRST)
)
SELECT gift_id, row_number() OVER in_order AS version_number, update_id, exported_at AS valid_from,
    lead(exported_at) OVER in_order AS valid_to, lead(gift_id) OVER in_order IS NULL AS is_current,
    state.*
FROM starts
WINDOW in_order AS (PARTITION BY gift_id ORDER BY update_id NULLS FIRST)
