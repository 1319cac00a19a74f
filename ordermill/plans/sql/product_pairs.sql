WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        -- include: plans/basket_members
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
