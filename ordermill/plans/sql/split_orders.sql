WITH parts AS (
    SELECT o.order_id, i.product_distribution_center_id AS center_id, count(*) AS items
    FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
    WHERE o.order_id IS NOT NULL AND center_id IS NOT NULL
    GROUP BY o.order_id, center_id
)
SELECT order_id, count(*) AS center_count, sum(items)::BIGINT AS total_items,
       first(center_id ORDER BY items DESC, center_id) AS main_center_id,
       max(items) AS main_center_items
FROM parts
GROUP BY order_id
HAVING count(*) > 1
