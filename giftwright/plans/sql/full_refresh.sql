WITH described (table_name, layer, row_count, null_cells, total_cents) AS (
    SELECT 'stg_companies', 'staging', count(*), sum(len(cells) - list_count(cells)),
        NULL
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM stg_companies)
    UNION ALL
    SELECT 'stg_users', 'staging', count(*), sum(len(cells) - list_count(cells)),
        NULL
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM stg_users)
    UNION ALL
    SELECT 'stg_gift_batches', 'staging', count(*), sum(len(cells) - list_count(cells)),
        NULL
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM stg_gift_batches)
    UNION ALL
    SELECT 'stg_gifts', 'staging', count(*), sum(len(cells) - list_count(cells)),
        coalesce(sum(final_amount_cents), 0)
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM stg_gifts)
    UNION ALL
    SELECT 'stg_products', 'staging', count(*), sum(len(cells) - list_count(cells)),
        NULL
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM stg_products)
    UNION ALL
    SELECT 'int_gifts_enriched', 'intermediate', count(*), sum(len(cells) - list_count(cells)),
        coalesce(sum(final_amount_cents), 0)
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM int_gifts_enriched)
    UNION ALL
    SELECT 'int_sender_segment', 'intermediate', count(*), sum(len(cells) - list_count(cells)),
        NULL
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM int_sender_segment)
    UNION ALL
    SELECT 'fct_gmv_daily', 'marts', count(*), sum(len(cells) - list_count(cells)),
        coalesce(sum(gmv_cents), 0)
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM fct_gmv_daily)
    UNION ALL
    SELECT 'fct_acceptance_rate', 'marts', count(*), sum(len(cells) - list_count(cells)),
        NULL
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM fct_acceptance_rate)
    UNION ALL
    SELECT 'fct_sender_ltv', 'marts', count(*), sum(len(cells) - list_count(cells)),
        coalesce(sum((100 * gmv_lifetime_usd)::BIGINT), 0)
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM fct_sender_ltv)
)
SELECT table_name, layer, row_count, coalesce(null_cells, 0)::BIGINT AS null_cells,
    total_cents::BIGINT AS total_cents
FROM described
