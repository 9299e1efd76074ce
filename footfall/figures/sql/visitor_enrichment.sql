SELECT user_pseudo_id, bounce_sessions, COLUMNS('^acquisition_'), most_visited_page_title,
       preferred_device, preferred_platform, country, city, browser, operating_system
FROM (${marts/dim_visitor_profile})
