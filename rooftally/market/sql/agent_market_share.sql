SELECT district, deal, agent_name, count(*) AS n_listings, count(*) / sum(count(*)) OVER market AS share,
    rank() OVER (market ORDER BY count(*) DESC)::INT AS agent_rank
FROM listings_harmonised
WHERE district IS NOT NULL AND deal IS NOT NULL AND agent_name IS NOT NULL
GROUP BY district, deal, agent_name
WINDOW market AS (PARTITION BY district, deal)
QUALIFY agent_rank <= 5
