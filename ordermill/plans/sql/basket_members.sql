SELECT DISTINCT o.order_id, i.product_id
FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
WHERE o.order_id IS NOT NULL AND i.product_id IS NOT NULL
