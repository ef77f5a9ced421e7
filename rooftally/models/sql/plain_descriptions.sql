-- DuckDB cannot decode entities. Here each one just ends a term, as all do that stand for no letter.
SELECT row_id, lower(regexp_replace(description, '&(amp;)*#?[A-Za-z0-9]+;', '&', 'g')) AS text,
    ('0x' || left(md5(description), 8))::BIGINT % 5 = 0 AS is_held_out
FROM current_rows
WHERE description IS NOT NULL
