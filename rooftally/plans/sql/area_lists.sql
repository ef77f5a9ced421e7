SELECT 'a' AS portal, outcode AS area FROM search_areas WHERE outcode IS NOT NULL
UNION SELECT 'b', 'capital'
UNION SELECT 'c', lower(pincode) FROM search_areas
WHERE pincode NOT IN ('EC1P', 'EC3P', 'EC2P', 'UB18', 'E77', 'E98', 'SW99', 'SW95', 'EC4P', 'W1A')
