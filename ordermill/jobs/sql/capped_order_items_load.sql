SELECT order_id, inventory_item_id, sale_price, created_at AT TIME ZONE 'UTC' AS created_at
FROM order_items
ORDER BY ALL NULLS FIRST
LIMIT 100000
