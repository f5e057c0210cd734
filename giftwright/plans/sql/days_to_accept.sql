SELECT gift_id, sent_at, accepted_at, days_to_accept FROM stg_gifts
