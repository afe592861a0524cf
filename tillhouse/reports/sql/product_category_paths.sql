WITH RECURSIVE walks (origin, ids, names, next) AS (
    SELECT product_category_id, [product_category_id], [coalesce(category_name, '')], parent_product_category_id
    FROM product_category
    UNION ALL
    SELECT
        origin, [product_category_id] || ids, [coalesce(category_name, '')] || names, parent_product_category_id
    FROM walks
    JOIN product_category ON product_category_id = next
    WHERE NOT list_contains(ids, next)
),
ends AS (
    SELECT
        *, CASE WHEN next IS NULL THEN 'rooted' WHEN list_contains(ids, next) THEN 'loop' ELSE 'broken' END AS outcome
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(ids) DESC) = 1
)
SELECT
    p.product_id,
    coalesce(ends.outcome, 'none') AS outcome,
    top.product_category_id AS top_category_id,
    top.category_name AS top_category_name,
    CASE WHEN ends.outcome <> 'loop' THEN len(ids)::INTEGER END AS depth,
    CASE WHEN ends.outcome <> 'loop' THEN list_aggregate(names, 'string_agg', ' > ') END AS category_path
FROM product p
LEFT JOIN ends ON origin = p.product_category_id
LEFT JOIN product_category top ON top.product_category_id = CASE WHEN ends.outcome <> 'loop' THEN ids[1] END
