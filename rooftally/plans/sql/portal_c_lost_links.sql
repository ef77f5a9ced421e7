SELECT run_date, url, if(bool_or(page_no = 0), 'single_entry', 'later_page') AS cause
FROM links_in_planned_areas
ANTI JOIN portal_c_links USING (run_date, url)
GROUP BY ALL
