SELECT p.id AS product_id, p.name AS product_name, d.name AS distribution_center,
       count(*) AS total_quantity_sold
FROM order_items o
LEFT JOIN inventory_items i ON o.inventory_item_id = i.id
LEFT JOIN products p ON i.product_id = p.id
LEFT JOIN distribution_centers d ON i.product_distribution_center_id = d.id
GROUP BY p.id, p.name, d.name
