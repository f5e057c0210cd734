WITH split AS (
    SELECT line_id, line_text,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        ) AS f
    FROM gift_csv_lines
), named AS (
    SELECT line_id, line_text, f[1] AS gift, f[2] AS batch, f[3] AS product, f[4] AS email,
        f[5] AS sent, f[6] AS opened, f[7] AS accepted, f[8] AS shipped, f[9] AS delivered,
        f[10] AS amount, f[11] AS swapped
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
        WHEN line_text = 'gift_id,batch_id,product_id,recipient_email,sent_at,opened_at,'
            || 'accepted_at,shipped_at,delivered_at,final_amount_cents,was_swapped' THEN 'header'
        WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*)){11}')
            THEN 'malformed'
        WHEN READ_INTEGER(gift) IS NULL
            OR (batch IS NOT NULL AND READ_INTEGER(batch) IS NULL)
            OR (product IS NOT NULL AND READ_INTEGER(product) IS NULL) THEN 'bad_id'
        ELSE 'loaded'
    END AS status
    FROM named
)
SELECT line_id, status, READ_INTEGER(gift) AS gift_id, READ_INTEGER(batch) AS batch_id,
    READ_INTEGER(product) AS product_id, email AS recipient_email, READ_TIME(sent) AS sent_at,
    READ_TIME(opened) AS opened_at, READ_TIME(accepted) AS accepted_at,
    READ_TIME(shipped) AS shipped_at, READ_TIME(delivered) AS delivered_at,
    READ_INTEGER(amount) AS final_amount_cents, READ_FLAG(swapped) AS was_swapped
FROM judged
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status != 'loaded'
