SELECT d.name AS distribution_center,
       row_number() OVER (
           PARTITION BY d.name ORDER BY count(*) DESC, p.id, p.name NULLS FIRST
       )::INT AS place,
       p.id AS product_id, p.name AS product_name, count(*) AS total_quantity_sold,
       count(*) / sum(count(*)) OVER (PARTITION BY d.name) AS center_share
FROM order_items o
JOIN inventory_items i ON o.inventory_item_id = i.id
JOIN products p ON i.product_id = p.id
JOIN distribution_centers d ON i.product_distribution_center_id = d.id
WHERE d.name IS NOT NULL
GROUP BY d.name, p.id, p.name
QUALIFY place <= 10
