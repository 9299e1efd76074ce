WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS holders
    FROM (SELECT DISTINCT session_id || ':' || user_pseudo_id AS session, ${functions/page} AS page
          FROM curated_events
          WHERE event_name = 'page_view' AND session IS NOT NULL AND page_location IS NOT NULL)
)
SELECT a.page AS page_a, b.page AS page_b, count(*) AS sessions_both,
       a.holders AS sessions_a, b.holders AS sessions_b,
       count(*) * (SELECT count(DISTINCT session) FROM members) / (a.holders * b.holders) AS lift
FROM members AS a JOIN members AS b ON a.session = b.session AND a.page < b.page
GROUP BY a.page, b.page, a.holders, b.holders
HAVING count(*) >= 5
