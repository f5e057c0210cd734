SELECT gift_id, opened_at, accepted_at, has_lifecycle_anomaly FROM stg_gifts
