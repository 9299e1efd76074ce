WITH verdicts AS (
    SELECT count(*) OVER (PARTITION BY user_pseudo_id) = 1 AS one_row_per_visitor,
           if(p.visitor_type = 'New', total_sessions = 1, total_sessions > 1) AS visitor_type,
           (is_high_value = 1) = (total_revenue_usd > 0) AND has_converted IN (0, 1) AS value_flags,
           first_seen_date <= last_seen_date AND days_since_first_visit >= 0
               AND days_since_last_visit >= 0 AND active_days >= 1 AS journey_dates,
           total_sessions > 0 AND total_sessions >= bounce_sessions AS session_ratios,
           EXISTS (
               FROM curated_events AS e
               WHERE e.user_pseudo_id IS NOT DISTINCT FROM p.user_pseudo_id
                 AND event_date IS NOT DISTINCT FROM first_seen_date
                 AND traffic_source IS NOT DISTINCT FROM acquisition_source
                 AND traffic_medium IS NOT DISTINCT FROM acquisition_medium
                 AND traffic_campaign IS NOT DISTINCT FROM acquisition_campaign
           ) AS first_touch
    FROM (${marts/dim_visitor_profile}) AS p
)
SELECT rule_name, (SELECT count(*) FROM verdicts) AS checked, violations
FROM (SELECT count(if(COLUMNS(*), NULL, 1)) FROM verdicts)
UNPIVOT (violations FOR rule_name IN (COLUMNS(*)))
