SELECT company_id, gifts_sent AS total_gifts_sent, median_gifts_per_batch,
    (100000 * matured_accepted // nullif(matured_sent, 0) + 5) // 10 / 10000 AS acceptance_rate,
    if(gifts_sent >= 100
            AND (median_gifts_per_batch >= 50 OR 5 * matured_accepted <= nullif(matured_sent, 0)),
        'mass_outreach', 'targeted') AS sender_segment
FROM company_acceptance
LEFT JOIN median_batch_size USING (company_id)
