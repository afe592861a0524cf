WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reached (doc_id, reaches) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = reaches
)
SELECT doc_id, n_shingles, min(reaches) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
