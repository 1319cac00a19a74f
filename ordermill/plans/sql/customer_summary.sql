WITH sold AS (
    SELECT o.user_id, o.order_id, o.sale_price, p.id AS product_id,
           o.created_at AT TIME ZONE 'UTC' AS ordered_at,
           ordered_at::DATE
               - lag(ordered_at::DATE) OVER (PARTITION BY o.user_id ORDER BY o.created_at) AS pause
    FROM order_items o
    JOIN inventory_items i ON o.inventory_item_id = i.id
    JOIN products p ON i.product_id = p.id
)
SELECT user_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       sum(sale_price)::DOUBLE AS total_amount, count(DISTINCT product_id) AS unique_products,
       min(ordered_at) AS first_order_date, max(ordered_at) AS last_order_date,
       max(nullif(pause, 0))::INT AS longest_gap_days
FROM sold
GROUP BY user_id
