SELECT grouping(sender_segment) = 1 AS is_total, sender_segment, count(*) AS gift_count,
    count(sent_at) AS sent, count(opened_at) AS opened, count(accepted_at) AS accepted,
    count(shipped_at) AS shipped, count(delivered_at) AS delivered,
    avg(was_opened::INT) AS opened_share, avg(was_accepted::INT) AS accepted_share,
    avg(was_shipped::INT) AS shipped_share, avg(was_delivered::INT) AS delivered_share,
    avg((NOT was_accepted)::INT) FILTER (was_opened) AS open_dropoff_share
FROM labelled_gifts
GROUP BY ROLLUP (sender_segment)
