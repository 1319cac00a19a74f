SELECT order_id, count(*) AS orphan_items
FROM order_items o
WHERE NOT EXISTS (SELECT 1 FROM inventory_items i WHERE i.id = o.inventory_item_id)
GROUP BY order_id
