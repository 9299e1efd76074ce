WITH merged AS (
    FROM (${reports/page_sequences})
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY user_pseudo_id, session_id ORDER BY view_no)
),
routes AS (
    SELECT DISTINCT user_pseudo_id, session_id, page AS page_1,
           lead(page, 1) OVER session AS page_2, lead(page, 2) OVER session AS page_3
    FROM merged
    WINDOW session AS (PARTITION BY user_pseudo_id, session_id ORDER BY view_no)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, page_1, page_2, page_3))::INTEGER AS rank_no,
       page_1, page_2, page_3, count(*) AS sessions, count(*) FILTER (converted) AS conversions
FROM routes JOIN (${operators/sessions}) USING (user_pseudo_id, session_id)
WHERE page_3 IS NOT NULL
GROUP BY page_1, page_2, page_3
QUALIFY rank_no <= 100
