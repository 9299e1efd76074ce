WITH written AS (
    SELECT *, string_split(regexp_extract(split_part(page_location, '#', 1), '(?s)\?(.*)', 1), '&') AS pieces,
           [[piece[length(name) + 1:] FOR piece IN pieces IF starts_with(piece, name)][1]
            FOR name IN ['utm_source=', 'utm_medium=', 'utm_campaign=']] AS raw_tags
    FROM curated_events
    WHERE event_name = 'page_view'
),
decoded AS (
    SELECT * EXCLUDE (utm_source, utm_medium, utm_campaign),
           coalesce(CASE WHEN regexp_full_match(COLUMNS('^utm_'), '([^%]|%[0-9A-Fa-f]{2})*')
                         THEN try(url_decode(replace(COLUMNS('^utm_'), '+', ' '))) END,
                    COLUMNS('^utm_'))
    FROM (SELECT *, raw_tags[1] AS utm_source, raw_tags[2] AS utm_medium, raw_tags[3] AS utm_campaign
          FROM written)
)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS pageviews,
       count(DISTINCT user_pseudo_id) AS visitors,
       count(coalesce(nullif(utm_source, traffic_source), nullif(utm_medium, traffic_medium),
                      nullif(utm_campaign, traffic_campaign))) AS mismatches
FROM decoded
WHERE coalesce(utm_source, utm_medium, utm_campaign) IS NOT NULL
GROUP BY ALL
