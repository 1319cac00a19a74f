WITH arrivals (table_name, exported_at, created_at, latest_event) AS (
    SELECT 'order_items', exported_at, created_at,
           greatest(created_at, shipped_at, delivered_at, returned_at)
    FROM order_items
    UNION ALL
    SELECT 'inventory_items', exported_at, created_at, greatest(created_at, sold_at)
    FROM inventory_items
)
SELECT table_name, (exported_at AT TIME ZONE 'UTC')::DATE AS export_date, count(*) AS row_count,
       count(*) FILTER (lag_hours > 24) AS late_rows, max(lag_hours) AS max_lag_hours,
       min(created_at) AT TIME ZONE 'UTC' AS oldest_created_at
FROM (SELECT *, (epoch_us(exported_at) - epoch_us(latest_event)) / 3.6e9 AS lag_hours FROM arrivals)
GROUP BY table_name, export_date
