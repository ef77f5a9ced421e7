WITH planned AS (
    SELECT run_date, search_type, area, unnest(generate_series(0, last_offset, 24))::INT AS page_no
    FROM portal_a_result_counts
    WHERE last_offset > 0
)
SELECT planned.*,
    'https://www.portal-a.example/property-' || if(search_type = 'sale', 'for-sale', 'to-rent')
        || '/find.html?locationIdentifier=' || replace(area, '^', '%5E') || '&index=' || page_no
        || '&propertyTypes=&maxDaysSinceAdded=1&mustHave=&dontShow=&furnishTypes=&keywords=' AS url,
    capture_id IS NOT NULL AS captured
FROM planned
LEFT JOIN (FROM standing_captures WHERE portal = 'a') USING (run_date, search_type, area, page_no)
