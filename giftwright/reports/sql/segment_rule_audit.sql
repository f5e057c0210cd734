SELECT company_id,
    coalesce(COLUMNS('^(gifts_sent|gifts_accepted|matured_sent|matured_accepted)$'), 0) AS '\1',
    matured_rate, median_gifts_per_batch, sender_segment,
    CASE WHEN has_volume IS NULL THEN 'no_gifts'
        WHEN NOT has_volume THEN 'low_volume'
        WHEN sends_in_bulk THEN if(has_low_acceptance, 'bulk_and_low_acceptance', 'bulk')
        ELSE if(has_low_acceptance, 'low_acceptance', 'neither') END AS decided_by
FROM companies
LEFT JOIN company_acceptance USING (company_id)
LEFT JOIN median_batch_size USING (company_id)
LEFT JOIN classify_segment USING (company_id)
