SELECT company_id, count(*) AS batch_count, avg(gifts_in_batch) AS mean_size,
    max(gifts_in_batch) AS max_size, var_samp(gifts_in_batch) AS size_variance,
    sqrt(size_variance) / mean_size AS size_cv,
    sum(if(gifts_in_batch >= 50, gifts_in_batch, 0)) / sum(gifts_in_batch) AS bulk_gift_share
FROM batch_sizes
WHERE company_id IS NOT NULL
GROUP BY company_id
