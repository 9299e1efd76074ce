SELECT user_pseudo_id, first_seen_date, last_seen_date FROM (${marts/dim_users})
