WITH items AS (
    SELECT *,
        -- include: jobs/load_number
    FROM order_items
), stock AS (
    SELECT *,
        -- include: jobs/load_number
    FROM inventory_items
)
SELECT load_no, p.id AS product_id, p.name AS product_name, d.name AS distribution_center,
       count(*) AS total_quantity_sold
FROM (VALUES (1), (2), (3)) loads (load_no)
JOIN items o ON o.first_load <= load_no
LEFT JOIN stock i ON o.inventory_item_id = i.id AND i.first_load <= load_no
LEFT JOIN products p ON i.product_id = p.id
LEFT JOIN distribution_centers d ON i.product_distribution_center_id = d.id
GROUP BY load_no, p.id, p.name, d.name
