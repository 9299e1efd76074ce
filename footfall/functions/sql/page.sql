regexp_extract(page_location, '^[^?#]*')
