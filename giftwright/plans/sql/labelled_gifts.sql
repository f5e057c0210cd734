SELECT gift.*, segment.sender_segment
FROM judged_gifts gift
LEFT JOIN int_sender_segment segment USING (company_id)
