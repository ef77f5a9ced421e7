WITH searches AS (
    SELECT *, unnest(['sale', 'rent']) AS search_type, unnest(['for-sale', 'to-rent']) AS deal FROM area_lists
)
SELECT portal, search_type, area, if(portal = 'b', 1, 0) AS page_no,
    'https://www.portal-' || portal || '.example/' || CASE portal
        WHEN 'a' THEN 'property-' || deal || '/find.html?locationIdentifier=' || replace(area, '^', '%5E')
            || '&index=0&propertyTypes=&maxDaysSinceAdded=1&mustHave=&dontShow=&furnishTypes=&keywords='
        WHEN 'b' THEN deal || '/property/capital/?q=Capital&search_source=home&chain_free=&added=24_hours&pn=1'
        ELSE deal || '/property/' || area || '/?page=0&recently-added=24-hours&view=grid' END AS url
FROM searches
