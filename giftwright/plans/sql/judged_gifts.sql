-- Enriched gifts with the terms that most definitions use.
SELECT *,
    sent_at::DATE AS sent_date,
    accepted_at::DATE AS accepted_date,
    coalesce(final_amount_cents, 0) AS cents,
    was_accepted AND NOT has_lifecycle_anomaly AS is_booked,
    NOT has_lifecycle_anomaly AND (sent_at::DATE + 14 <= (SELECT as_of FROM run_date)) IS TRUE
        AS is_matured,
    CASE WHEN contains(recipient_email, '@') THEN lower(trim(recipient_email, ' ')) END AS recipient
FROM int_gifts_enriched
