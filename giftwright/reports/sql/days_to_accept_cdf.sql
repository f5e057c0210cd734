SELECT within_days::BIGINT AS within_days,
    (SELECT count(days_to_accept) FROM stg_gifts) AS gifts_accepted,
    (SELECT count(*) FROM stg_gifts WHERE days_to_accept <= limits.within_days) AS gifts_within,
    (SELECT avg((days_to_accept <= limits.within_days)::INT) FROM stg_gifts) AS share_within
FROM unnest([1, 3, 7, 14]) AS limits (within_days)
