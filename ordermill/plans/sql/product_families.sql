WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        -- include: plans/basket_members
    )
), links AS MATERIALIZED (
    SELECT a.product_id AS origin, b.product_id AS target
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY origin, target, a.baskets, b.baskets
    HAVING count(*) >= 3 AND count(*) * 10 >= greatest(a.baskets, b.baskets)
), reach (product_id, kin) AS (
    SELECT product_id, product_id FROM members
    UNION
    SELECT product_id, target FROM reach JOIN links ON kin = origin
)
SELECT product_id, min(kin) AS family_id, count(*) AS family_size
FROM reach
GROUP BY product_id
