WITH plain_texts AS (FROM plain_descriptions)
FROM ({text_themes})
