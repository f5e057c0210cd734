WITH pending AS (
    SELECT row_number() OVER () AS id, sent_date, cents
    FROM judged_gifts
    WHERE is_booked AND accepted_at = TIMESTAMP '2025-12-31 23:59:59'
), weights AS (
    SELECT (accepted_date - sent_date)::INT AS days, count(*) AS weight
    FROM judged_gifts
    WHERE is_matured AND accepted_at != TIMESTAMP '2025-12-31 23:59:59' AND days >= 0
    GROUP BY ALL
), shares AS (
    SELECT coalesce(sent_date + days, DATE '2025-12-31') AS expected_date, cents,
        coalesce(weight / sum(weight) OVER (PARTITION BY id), 1) AS part
    FROM pending
    LEFT JOIN weights ON sent_date + days > DATE '2025-12-31'
)
SELECT expected_date, fsum(part) AS expected_gifts, fsum(part * cents) AS expected_cents
FROM shares
GROUP BY expected_date
