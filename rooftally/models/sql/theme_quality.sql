WITH plain_texts AS (
    FROM plain_descriptions WHERE NOT is_held_out
), named_terms AS MATERIALIZED (
    SELECT DISTINCT theme, unnest(string_split(theme, ', ')) AS term FROM ({text_themes})
), unseen AS (
    SELECT regexp_extract_all(text, '\p{L}{3,}') AS terms FROM plain_descriptions WHERE is_held_out
), shares AS (
    SELECT a.theme, a.term, b.term AS other,
        count(*) FILTER (list_contains(terms, a.term)) / count(*) AS p_one,
        count(*) FILTER (list_contains(terms, b.term)) / count(*) AS p_other,
        count(*) FILTER (list_contains(terms, a.term) AND list_contains(terms, b.term)) / count(*) AS p_both
    FROM named_terms AS a JOIN named_terms AS b ON a.theme = b.theme AND a.term < b.term
    LEFT JOIN unseen ON true
    GROUP BY ALL
)
SELECT theme, avg(CASE WHEN p_one + p_other = 0 THEN NULL WHEN p_both = 0 THEN -1 WHEN p_both = 1 THEN 1
    ELSE ln(p_one * p_other) / ln(p_both) - 1 END) AS coherence
FROM shares
GROUP BY ALL
