WITH items AS (
    SELECT DISTINCT ON (id) * FROM order_items WHERE id IS NOT NULL
    ORDER BY exported_at DESC NULLS LAST, sale_price, status, order_id, inventory_item_id, created_at
), stock AS (
    SELECT DISTINCT ON (id) * FROM inventory_items
    ORDER BY exported_at DESC NULLS LAST, product_id, product_distribution_center_id, cost
), catalogue AS (
    SELECT row_number() OVER (ORDER BY id) AS key, id, min(name) AS name
    FROM products WHERE id IS NOT NULL GROUP BY id
), centers AS (
    SELECT row_number() OVER (ORDER BY id) AS key, id, min(name) AS name
    FROM distribution_centers WHERE id IS NOT NULL GROUP BY id
)
SELECT i.id AS item_id, i.order_id, i.sale_price, i.created_at, s.cost,
       coalesce(p.key, 0) AS product_key, p.id AS product_id, p.name AS product_name,
       coalesce(c.key, 0) AS center_key, c.id AS center_id, c.name AS center_name
FROM items i
LEFT JOIN stock s ON i.inventory_item_id = s.id
LEFT JOIN catalogue p ON s.product_id = p.id
LEFT JOIN centers c ON s.product_distribution_center_id = c.id
