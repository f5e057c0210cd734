WITH RECURSIVE contacts AS (
    SELECT DISTINCT company_id, recipient FROM judged_gifts WHERE company_id IS NOT NULL
), pairs AS (
    SELECT one.company_id, other.company_id AS partner, recipient
    FROM contacts one
    JOIN contacts other USING (recipient)
    WHERE one.company_id != other.company_id
), reachable (company_id, member) AS (
    SELECT company_id, company_id FROM contacts
    UNION
    SELECT partner, member
    FROM reachable
    JOIN (SELECT DISTINCT company_id, partner FROM pairs) USING (company_id)
    WHERE member < partner
)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_companies,
    count(*) FILTER (sender_segment = 'mass_outreach') OVER (PARTITION BY group_id)
        AS group_mass_companies,
    (SELECT count(DISTINCT recipient) FROM pairs WHERE pairs.company_id = grouped.company_id)
        AS shared_recipients
FROM (SELECT company_id, min(member) AS group_id FROM reachable GROUP BY ALL) grouped
JOIN int_sender_segment USING (company_id)
