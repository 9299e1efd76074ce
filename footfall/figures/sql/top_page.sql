SELECT user_pseudo_id, most_visited_page_title
FROM (${marts/dim_visitor_profile})
WHERE total_pageviews > 0
