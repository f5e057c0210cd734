SELECT gift_id, was_sent, was_opened, was_accepted, was_shipped, was_delivered FROM stg_gifts
