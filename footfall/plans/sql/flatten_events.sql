SELECT ${functions/event_date} AS event_date,
       make_timestamp(event_timestamp // 1000000 * 1000000) AS event_timestamp,
       event_name, event_value_in_usd, is_active_user, user_id, user_pseudo_id,
       make_timestamp(user_first_touch_timestamp // 1000000 * 1000000) AS user_first_touch_timestamp,
       user_ltv.revenue AS user_ltv_revenue, user_ltv.currency AS user_ltv_currency,
       [p.value.string_value FOR p IN event_params IF p.key = 'page_title'][1] AS page_title,
       [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
       [p.value.string_value FOR p IN event_params IF p.key = 'page_referrer'][1] AS page_referrer,
       [p.value.int_value FOR p IN event_params IF p.key = 'session_id'][1] AS session_id,
       [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1]
           AS engagement_time_msec,
       [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_number'][1]
           AS ga_session_number,
       device.category AS device_category, device.operating_system AS device_os,
       device.browser AS device_browser, device.language AS device_language,
       device.web_info.hostname AS hostname,
       geo.country AS geo_country, geo.region AS geo_region, geo.city AS geo_city,
       geo.continent AS geo_continent,
       raw.traffic_source.source AS traffic_source, raw.traffic_source.medium AS traffic_medium,
       raw.traffic_source.name AS traffic_campaign,
       platform, stream_id,
       ecommerce.purchase_revenue_in_usd AS purchase_revenue_usd,
       ecommerce.transaction_id AS transaction_id,
       ecommerce.total_item_quantity AS total_item_quantity
FROM raw_events AS raw
