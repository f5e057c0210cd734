-- The segments as they would be if each gift had been exported once.
WITH counted_gifts AS (SELECT DISTINCT * FROM stg_gifts)
SELECT * FROM REBUILD(int_sender_segment)
