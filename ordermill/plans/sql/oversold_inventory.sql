SELECT inventory_item_id, count(DISTINCT id) AS item_count,
       count(DISTINCT order_id) AS order_count,
       min(created_at) AT TIME ZONE 'UTC' AS first_claimed_at,
       max(created_at) AT TIME ZONE 'UTC' AS last_claimed_at
FROM order_items
WHERE id IS NOT NULL AND inventory_item_id IS NOT NULL
GROUP BY inventory_item_id
HAVING item_count > 1
