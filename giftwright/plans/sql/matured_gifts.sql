SELECT gift_id, batch_id, sent_date, was_accepted FROM judged_gifts WHERE is_matured
