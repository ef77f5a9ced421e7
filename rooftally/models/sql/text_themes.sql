-- plain_texts has a lower-case text in each row.
WITH RECURSIVE clauses AS MATERIALIZED (
    SELECT row_number() OVER () AS clause_no, clause
    FROM (SELECT unnest(regexp_split_to_array(text, '[.,!?;](?:[ \t-\r]|$)')) AS clause FROM plain_texts)
), uses AS MATERIALIZED (
    FROM (SELECT DISTINCT clause_no, unnest(regexp_extract_all(clause, '\p{L}{3,}')) AS term FROM clauses)
    -- Those of Spark's English stop words that could be terms.
    WHERE term NOT IN (
        'myself', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'him', 'his',
        'himself', 'she', 'her', 'hers', 'herself', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves',
        'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'are', 'was', 'were', 'been', 'being',
        'have', 'has', 'had', 'having', 'does', 'did', 'doing', 'the', 'and', 'but', 'because', 'until', 'while',
        'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above',
        'below', 'from', 'down', 'out', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there',
        'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such',
        'nor', 'not', 'only', 'own', 'same', 'than', 'too', 'very', 'can', 'will', 'just', 'don', 'should', 'now',
        'cannot', 'could', 'ought', 'would')
), counted AS (
    SELECT term, count(*) AS n_clauses FROM uses GROUP BY ALL
), pairs AS (
    SELECT a.term, b.term AS other, count(*) AS n_shared
    FROM uses AS a JOIN uses AS b ON a.clause_no = b.clause_no AND a.term != b.term
    GROUP BY ALL
), edges AS MATERIALIZED (
    SELECT pairs.term, other
    FROM pairs JOIN counted AS a ON a.term = pairs.term JOIN counted AS b ON b.term = other
    WHERE n_shared >= 10 AND 4 * n_shared >= greatest(a.n_clauses, b.n_clauses)
), reached(term, origin) AS (
    SELECT term, term FROM edges
    UNION SELECT other, origin FROM reached JOIN edges USING (term) WHERE origin < other
), members AS (
    SELECT term, n_clauses, min(origin) AS origin FROM reached JOIN counted USING (term) GROUP BY term, n_clauses
), titles AS (
    SELECT origin, array_to_string(list(term ORDER BY n_clauses DESC, term)[:5], ', ') AS theme
    FROM members GROUP BY origin
)
SELECT theme, term, n_clauses FROM members JOIN titles USING (origin)
