WITH units AS (
    SELECT product_id, product_distribution_center_id AS center_id, created_at, sold_at
    FROM inventory_items
    WHERE product_id IS NOT NULL AND center_id IS NOT NULL AND created_at IS NOT NULL
      AND (sold_at IS NULL OR sold_at > created_at)
), movements (product_id, center_id, moment, change) AS (
    SELECT product_id, center_id, created_at AT TIME ZONE 'UTC', 1 FROM units
    UNION ALL
    SELECT product_id, center_id, sold_at AT TIME ZONE 'UTC', -1 FROM units
    WHERE sold_at IS NOT NULL
)
SELECT product_id, center_id, moment AS out_from, lead(moment) OVER shelf AS out_until,
       (epoch_us(out_until) - epoch_us(out_from)) / 3.6e9 AS out_hours
FROM movements
GROUP BY product_id, center_id, moment
WINDOW shelf AS (PARTITION BY product_id, center_id ORDER BY moment)
QUALIFY sum(sum(change)) OVER shelf = 0
