WITH deliveries AS (
    SELECT i.product_distribution_center_id AS center_id,
           date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS order_month,
           count(*) AS n,
           list_sort(list((epoch_us(o.delivered_at) - epoch_us(o.created_at)) / 3.6e9)) AS waits
    FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
    WHERE o.delivered_at >= o.created_at
    GROUP BY center_id, order_month
)
SELECT center_id, order_month, n AS delivered_items, list_avg(waits) AS mean_hours,
       waits[(n + 1) // 2] AS median_hours, waits[(95 * n + 99) // 100] AS p95_hours
FROM deliveries
