WITH sizes AS (SELECT company_id, list(gifts_in_batch) AS sizes FROM batch_sizes GROUP BY ALL)
SELECT sender_segment, count(*) AS company_count, sum(len(sizes))::BIGINT AS batch_count,
    list_sort(flatten(list(sizes)))[(9 * batch_count + 9) // 10] AS p90_batch_size,
    avg(matured_rate) AS mean_company_rate, min(matured_rate) AS min_company_rate,
    min(total_gifts_sent) AS min_company_gifts
FROM int_sender_segment
JOIN company_acceptance USING (company_id)
JOIN sizes USING (company_id)
GROUP BY sender_segment
