WITH hosts AS (
    SELECT *, [
        nullif(regexp_replace(translate(regexp_extract(host, '^[^:]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '^www\.', ''), '')
        FOR host IN [regexp_extract(page_referrer, '://([^/?#]*)', 1), hostname]
    ] AS cleaned
    FROM curated_events
)
SELECT cleaned[1] AS referrer_host, count(*) AS pageviews, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT session_id || ':' || user_pseudo_id) AS sessions,
       coalesce(referrer_host IN (SELECT cleaned[2] FROM hosts), false) AS is_own
FROM hosts
WHERE event_name = 'page_view' AND page_referrer IS NOT NULL
GROUP BY referrer_host
