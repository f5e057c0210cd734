SELECT company_id, total_gifts_sent >= 100 AS has_volume,
    median_gifts_per_batch >= 50 AS sends_in_bulk,
    matured_sent > 0 AND 5 * matured_accepted <= matured_sent AS has_low_acceptance, sender_segment
FROM int_sender_segment
JOIN company_acceptance USING (company_id)
