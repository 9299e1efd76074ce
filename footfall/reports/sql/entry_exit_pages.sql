SELECT page, count(*) AS pageviews, count(*) FILTER (view_no = 1) AS entrances,
       count(*) FILTER (view_no = views) AS exits, count(*) FILTER (view_no = 1 AND bounced) AS bounces,
       coalesce(sum(revenue) FILTER (view_no = 1), 0)::DOUBLE AS revenue_usd
FROM (${reports/page_sequences}) JOIN (${operators/sessions}) USING (user_pseudo_id, session_id)
GROUP BY page
