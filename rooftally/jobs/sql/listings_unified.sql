FROM portal_a_listings UNION ALL FROM portal_b_listings UNION ALL FROM portal_c_listings
