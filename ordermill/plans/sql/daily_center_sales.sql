WITH daily AS (
    SELECT i.product_distribution_center_id AS center_id,
           (o.created_at AT TIME ZONE 'UTC')::DATE AS sale_date,
           count(*) AS units, sum(o.sale_price)::DOUBLE AS revenue
    FROM order_items o LEFT JOIN inventory_items i ON o.inventory_item_id = i.id
    WHERE o.created_at IS NOT NULL
    GROUP BY center_id, sale_date
)
SELECT d.center_id, d.sale_date, d.units, d.revenue,
       sum(e.units) FILTER (d.sale_date - e.sale_date < 7)::BIGINT AS units_7d,
       d.units - coalesce(max(e.units) FILTER (d.sale_date - e.sale_date = 7), 0) AS week_change
FROM daily d
JOIN daily e
  ON d.center_id IS NOT DISTINCT FROM e.center_id AND d.sale_date - e.sale_date BETWEEN 0 AND 7
GROUP BY d.center_id, d.sale_date, d.units, d.revenue
