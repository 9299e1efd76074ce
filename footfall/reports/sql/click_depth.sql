WITH RECURSIVE views AS (
    SELECT regexp_extract(page_referrer, '^[^?#]*') AS referrer, ${functions/page} AS page,
           count(*) AS n
    FROM curated_events
    WHERE event_name = 'page_view' AND page_location IS NOT NULL
    GROUP BY ALL
),
reached(page, depth) USING KEY (page) AS (
    SELECT DISTINCT page, 0 FROM views WHERE page = 'https://shop.tolvique.example/'
    UNION ALL
    SELECT DISTINCT views.page, depth + 1
    FROM reached JOIN views ON views.referrer = reached.page
    WHERE views.page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth, sum(n)::BIGINT AS pageviews
FROM views LEFT JOIN reached USING (page)
GROUP BY ALL
