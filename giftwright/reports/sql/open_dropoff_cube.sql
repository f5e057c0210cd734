SELECT grouping(sender_segment, gift_type, is_international, category) AS rolled_up,
    sender_segment, gift_type, is_international, category, count(*) AS gifts_opened,
    count(*) - count(accepted_at) AS gifts_dropped, gifts_dropped / gifts_opened AS dropoff_share
FROM labelled_gifts
WHERE is_matured AND was_opened
GROUP BY CUBE (sender_segment, gift_type, is_international, category)
HAVING count(*) > 0
