SELECT user_pseudo_id, preferred_device, preferred_platform, country, city, browser, operating_system
FROM (${marts/dim_visitor_profile})
