-- A set can be frequent only if it still is without its last product.
WITH members AS (
    -- include: plans/basket_members
), pairs AS (
    SELECT a.order_id, a.product_id AS product_a, b.product_id AS product_b
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b) >= 5
), triples AS (
    SELECT p.*, c.product_id AS product_c
    FROM pairs p JOIN members c ON p.order_id = c.order_id AND p.product_b < c.product_id
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b, product_c) >= 5
)
SELECT product_a, product_b, product_c, product_d, count(*) AS basket_count
FROM (
    SELECT *, NULL::BIGINT AS product_d FROM triples
    UNION ALL
    SELECT t.*, d.product_id
    FROM triples t JOIN members d ON t.order_id = d.order_id AND t.product_c < d.product_id
)
GROUP BY ALL
HAVING count(*) >= 5
