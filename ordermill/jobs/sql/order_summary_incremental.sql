WITH items AS (
    SELECT *,
        -- include: jobs/load_number
    FROM order_items
), stock AS (
    SELECT *,
        -- include: jobs/load_number
    FROM inventory_items
)
SELECT o.order_id, count(*) AS total_items, sum(o.sale_price)::DOUBLE AS total_amount,
       count(DISTINCT p.id) AS unique_products,
       min(o.created_at) AT TIME ZONE 'UTC' AS first_order_date,
       max(o.created_at) AT TIME ZONE 'UTC' AS last_order_date,
       max(greatest(o.first_load, i.first_load)) AS last_load_no
FROM items o
JOIN stock i ON o.inventory_item_id = i.id
JOIN products p ON i.product_id = p.id
GROUP BY o.order_id
