WITH views AS (${reports/page_sequences})
SELECT a.page AS from_page, b.page AS to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.page) AS move_share,
       avg(epoch_us(b.event_timestamp) - epoch_us(a.event_timestamp)) / 1000000 AS avg_seconds
FROM views AS a
JOIN views AS b ON a.user_pseudo_id = b.user_pseudo_id AND a.session_id = b.session_id
               AND b.view_no = a.view_no + 1
GROUP BY a.page, b.page
