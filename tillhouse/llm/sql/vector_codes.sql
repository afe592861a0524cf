WITH vectors AS (
    SELECT
        vec_id, label, len(embedding) // 16 AS width, row_number() OVER (ORDER BY vec_id) - 1 AS number,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
parts AS (
    SELECT vec_id, label, number, part, components[part * width + 1 : (part + 1) * width] AS point
    FROM vectors, range(16) t (part)
),
codebooks_0 AS (SELECT part, number AS entry, point AS centre FROM parts WHERE number < 64),
assigned_0 AS (
    SELECT
        vec_id, label, part, point, entry,
        list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS gap
    FROM parts JOIN codebooks_0 USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY gap, entry) = 1
),
codebooks_1 AS (
    SELECT part, entry, coalesce(list(mean ORDER BY place) FILTER (mean IS NOT NULL), centre) AS centre
    FROM codebooks_0
    LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM (SELECT part, entry, generate_subscripts(point, 1) AS place, unnest(point) AS x FROM assigned_0)
        GROUP BY ALL
    ) USING (part, entry)
    GROUP BY part, entry, centre
),
assigned_1 AS (
    SELECT
        vec_id, label, part, point, entry,
        list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS gap
    FROM parts JOIN codebooks_1 USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY gap, entry) = 1
),
codebooks_2 AS (
    SELECT part, entry, coalesce(list(mean ORDER BY place) FILTER (mean IS NOT NULL), centre) AS centre
    FROM codebooks_1
    LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM (SELECT part, entry, generate_subscripts(point, 1) AS place, unnest(point) AS x FROM assigned_1)
        GROUP BY ALL
    ) USING (part, entry)
    GROUP BY part, entry, centre
),
assigned_2 AS (
    SELECT
        vec_id, label, part, point, entry,
        list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS gap
    FROM parts JOIN codebooks_2 USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY gap, entry) = 1
)
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(gap)::BIGINT AS error,
    (sum(sum(gap)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM codebooks_2)
        AS codebooks_sha256
FROM assigned_2
GROUP BY vec_id, label
