SELECT o.id AS item_id, o.order_id, o.inventory_item_id, o.sale_price,
       o.created_at AT TIME ZONE 'UTC' AS created_at,
       date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS order_month,
       p.id AS product_id, p.name AS product_name, p.category,
       d.id AS center_id, d.name AS distribution_center
FROM order_items o
LEFT JOIN inventory_items i ON o.inventory_item_id = i.id
LEFT JOIN products p ON i.product_id = p.id
LEFT JOIN distribution_centers d ON i.product_distribution_center_id = d.id
