WITH worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
lengths AS (SELECT DISTINCT least(len(words), 10) AS length FROM worded WHERE is_item AND len(words) > 0),
windows AS MATERIALIZED (
    SELECT
        is_item, id, length, unnest(range(1, len(words) - length + 2)) AS start,
        unnest(
            list_transform(range(1, len(words) - length + 2), lambda i: array_to_string(words[i:i + length - 1], ' '))
        ) AS passage
    FROM worded JOIN lengths ON length = least(len(words), 10) OR NOT is_item
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.length)) AS position
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    any_value(n_words) AS n_words,
    count(DISTINCT position) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(position) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id
