SELECT * EXCLUDE (update_id, exported_at) FROM gift_versions WHERE update_id IS NULL
