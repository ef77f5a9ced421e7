SELECT DISTINCT run_date, url FROM links_in_planned_areas WHERE page_no = 0 AND n_entries > 1
