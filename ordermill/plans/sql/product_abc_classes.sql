WITH revenues AS (
    SELECT i.product_id, sum(o.sale_price) AS earned
    FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
    WHERE i.product_id IS NOT NULL
    GROUP BY i.product_id
    HAVING earned > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(earned) OVER best_first AS running,
           sum(earned) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, place, running / total AS cumulative_share,
       CASE WHEN (running - earned) * 100 < total * 80 THEN 'A'
            WHEN (running - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
