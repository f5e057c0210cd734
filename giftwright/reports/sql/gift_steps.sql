-- Each labelled gift once for every pair of neighbouring stages.
SELECT *,
    unnest(['sent', 'opened', 'accepted', 'shipped']) AS earlier,
    unnest(['opened', 'accepted', 'shipped', 'delivered']) AS later,
    unnest([sent_at, opened_at, accepted_at, shipped_at]) AS earlier_at,
    unnest([opened_at, accepted_at, shipped_at, delivered_at]) AS later_at
FROM labelled_gifts
