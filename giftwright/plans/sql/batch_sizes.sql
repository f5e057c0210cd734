SELECT company_id, batch_id, count(*) AS gifts_in_batch FROM int_gifts_enriched GROUP BY ALL
