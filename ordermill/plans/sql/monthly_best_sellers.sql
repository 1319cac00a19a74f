WITH monthly AS (
    SELECT date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS order_month,
           i.product_id, count(*) AS units
    FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
    WHERE i.product_id IS NOT NULL AND o.created_at IS NOT NULL
    GROUP BY order_month, i.product_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY units DESC, product_id) AS place
    FROM monthly
)
SELECT r.order_month, r.place, r.product_id, r.units,
       b.place AS previous_place, b.units AS previous_units
FROM ranked r
LEFT JOIN ranked b
  ON b.product_id = r.product_id AND b.order_month + INTERVAL 1 MONTH = r.order_month
WHERE r.place <= 10
