WITH named (target_table, id, exported_at) AS (
    SELECT 'inventory_items', inventory_item_id, exported_at FROM order_items
    UNION ALL SELECT 'shop_users', user_id, exported_at FROM order_items
    UNION ALL SELECT 'products', product_id, exported_at FROM inventory_items
    UNION ALL SELECT 'distribution_centers', product_distribution_center_id, exported_at
              FROM inventory_items
), known (target_table, id) AS (
    SELECT 'inventory_items', id FROM inventory_items
    UNION ALL SELECT 'shop_users', id FROM shop_users
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'distribution_centers', id FROM distribution_centers
)
SELECT target_table, id AS missing_id, count(*) AS referring_rows,
       min(exported_at) AT TIME ZONE 'UTC' AS first_seen,
       max(exported_at) AT TIME ZONE 'UTC' AS last_seen
FROM named ANTI JOIN known USING (target_table, id)
GROUP BY target_table, id
