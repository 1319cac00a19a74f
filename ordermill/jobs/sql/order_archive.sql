WITH old_orders AS (
    SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
    HAVING count(*) = count(*) FILTER (exported_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
), items AS (
    SELECT *, CASE WHEN order_id IN (FROM old_orders) THEN 'archive' ELSE 'live' END AS tier
    FROM order_items
), stored AS (
    SELECT 'order_items' AS table_name, tier, created_at, sale_price AS amount FROM items
    UNION ALL
    SELECT 'inventory_items', coalesce(tier, 'live'), created_at, cost
    FROM inventory_items
    LEFT JOIN (SELECT DISTINCT inventory_item_id AS id, tier FROM items) USING (id)
)
SELECT table_name, tier, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS created_month,
       count(*) AS row_count, sum(amount)::DOUBLE AS amount
FROM stored
GROUP BY ALL
