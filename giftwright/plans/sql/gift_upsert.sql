SELECT * EXCLUDE (update_id, exported_at), update_id
FROM gift_versions
QUALIFY row_number() OVER (PARTITION BY gift_id ORDER BY update_id DESC NULLS LAST) = 1
