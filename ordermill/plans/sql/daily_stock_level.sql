WITH units AS (
    SELECT * FROM inventory_items
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL
      AND (sold_at IS NULL OR sold_at >= created_at)
), movements (product_id, stock_date, received, sold) AS (
    SELECT product_id, (created_at AT TIME ZONE 'UTC')::DATE, 1, 0 FROM units
    UNION ALL
    SELECT product_id, (sold_at AT TIME ZONE 'UTC')::DATE, 0, 1 FROM units WHERE sold_at IS NOT NULL
)
SELECT product_id, stock_date,
       sum(received)::BIGINT AS received_units, sum(sold)::BIGINT AS sold_units,
       sum(sum(received - sold)) OVER (PARTITION BY product_id ORDER BY stock_date)::BIGINT
           AS closing_units
FROM movements
GROUP BY product_id, stock_date
