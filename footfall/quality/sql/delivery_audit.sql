SELECT file_path, count(notice_id) AS notices, min(notice_time) AS first_notice_at,
       count(landed) AS events, min(landed) AS arrived_at,
       CASE WHEN notices = 0 THEN 'unannounced' WHEN events = 0 THEN 'no_rows'
            WHEN notices > 1 THEN 'announced_again' ELSE 'ok' END AS status
FROM (
    FROM (${streaming/arrival_triggers})
    UNION ALL BY NAME
    SELECT file_path, arrived_at AS landed FROM raw_arrivals WHERE ends_with(file_path, '.parquet')
)
GROUP BY file_path
