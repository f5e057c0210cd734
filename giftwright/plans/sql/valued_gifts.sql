-- Labelled gifts with what they add to their sender's value.
SELECT *, if(was_accepted, final_amount_cents, 0) AS worth,
    sent_at < first_active_at + INTERVAL 4320 HOUR AS is_early
FROM labelled_gifts
LEFT JOIN sender_first_activity USING (sender_user_id)
