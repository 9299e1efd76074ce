WITH stored AS (${plans/stored_events}),
exported AS (FROM (${plans/corrected_events})),
labelled AS (
    SELECT 'stored' AS kind, -1 AS sign, * FROM stored
    UNION ALL SELECT 'exported', 1, * FROM exported
    UNION ALL SELECT 'missing', 0, * FROM (FROM exported EXCEPT ALL FROM stored)
    UNION ALL SELECT 'surplus', 0, * FROM (FROM stored EXCEPT ALL FROM exported)
)
SELECT event_date,
       count(*) FILTER (kind = 'stored') AS stored_rows,
       count(*) FILTER (kind = 'exported') AS exported_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'surplus') AS surplus_rows,
       coalesce(sum(sign * purchase_revenue_usd::DECIMAL(24, 6)), 0)::DOUBLE AS revenue_gap_usd,
       CASE WHEN exported_rows = 0 THEN 'not_exported'
            WHEN stored_rows = 0 THEN 'not_loaded'
            WHEN missing_rows + surplus_rows = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM labelled
GROUP BY event_date
