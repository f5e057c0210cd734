SELECT company_id, list_sort(list(gifts_in_batch))[(count(*) + 1) // 2] AS median_gifts_per_batch
FROM batch_sizes
WHERE company_id IS NOT NULL
GROUP BY company_id
