WITH timed AS (FROM curated_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL),
orphans AS (
    SELECT user_pseudo_id, event_timestamp, count(*) AS events,
           count(*) FILTER (event_name = 'page_view') AS pageviews
    FROM timed
    WHERE session_id IS NULL
    GROUP BY ALL
)
SELECT orphans.*,
       first(known.session_id ORDER BY known.event_timestamp DESC, known.session_id) AS session_id
FROM orphans
LEFT JOIN (FROM timed WHERE session_id IS NOT NULL) AS known
  ON known.user_pseudo_id = orphans.user_pseudo_id
 AND known.event_timestamp BETWEEN orphans.event_timestamp - INTERVAL 30 MINUTE
                               AND orphans.event_timestamp
GROUP BY ALL
