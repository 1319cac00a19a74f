WITH sales AS (
    SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS window_start,
           min(sale_price) AS price
    FROM order_items
    WHERE id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY id, created_at
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS units,
       sum(price)::DOUBLE AS revenue
FROM sales
GROUP BY window_start
