SELECT user_pseudo_id, session_id, started_at, ended_at, events AS total_events, pageviews,
       revenue::DOUBLE AS revenue_usd,
       CASE WHEN converted THEN 'converted' WHEN bounced THEN 'bounced' ELSE 'other' END AS outcome
FROM (${operators/sessions})
