SELECT id, order_id, inventory_item_id, sale_price, o.created_at AT TIME ZONE 'UTC' AS created_at,
       concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'missing_order' END,
           CASE WHEN inventory_item_id IS NULL THEN 'missing_inventory_item' END,
           CASE WHEN sale_price IS NULL THEN 'missing_price' END,
           CASE WHEN sale_price < 0 THEN 'negative_price' END,
           CASE WHEN o.created_at IS NULL THEN 'missing_time' END,
           CASE WHEN shipped_at < o.created_at OR delivered_at < o.created_at
                  OR returned_at < o.created_at OR delivered_at < shipped_at
                  OR returned_at < shipped_at OR returned_at < delivered_at
                THEN 'times_out_of_order' END
       ) AS reasons
FROM order_items o
WHERE reasons <> ''
