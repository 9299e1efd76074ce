SELECT user_pseudo_id,
       concat_ws(',',
           if(length(acquisition_campaign) > 256, 'acquisition_campaign', NULL),
           if(length(acquisition_medium) > 256, 'acquisition_medium', NULL),
           if(length(acquisition_source) > 256, 'acquisition_source', NULL),
           if(length(browser) > 128, 'browser', NULL),
           if(length(city) > 128, 'city', NULL),
           if(length(country) > 128, 'country', NULL),
           if(length(most_visited_page_title) > 512, 'most_visited_page_title', NULL),
           if(length(operating_system) > 128, 'operating_system', NULL),
           if(length(preferred_device) > 32, 'preferred_device', NULL),
           if(length(preferred_platform) > 32, 'preferred_platform', NULL),
           if(length(user_pseudo_id) <= 64, NULL, 'user_pseudo_id'),
           if(length(visitor_type) > 10, 'visitor_type', NULL)) AS broken_columns,
       broken_columns = '' AS is_stored
FROM (${marts/dim_visitor_profile})
