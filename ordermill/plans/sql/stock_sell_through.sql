SELECT product_id, product_distribution_center_id AS center_id,
       count(DISTINCT i.id) AS received_units,
       count(DISTINCT o.inventory_item_id) AS ordered_units,
       received_units - ordered_units AS unordered_units,
       ordered_units / received_units AS sell_through
FROM inventory_items i LEFT JOIN order_items o ON o.inventory_item_id = i.id
WHERE i.id IS NOT NULL
GROUP BY product_id, center_id
