SELECT user_id, READ_TIME(created_at) AS user_created_at, company_id FROM users
