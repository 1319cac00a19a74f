WITH stock AS (
    SELECT product_distribution_center_id AS center_id, product_id, cost,
           DATE '2025-01-01' - (created_at AT TIME ZONE 'UTC')::DATE AS age,
           CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365'
                ELSE '366+' END AS age_band
    FROM inventory_items
    WHERE created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND (sold_at IS NULL OR sold_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
)
SELECT center_id, age_band, count(*) AS units, count(DISTINCT product_id) AS product_count,
       sum(cost)::DOUBLE AS stock_cost,
       count(*) / sum(count(*)) OVER (PARTITION BY center_id) AS center_share
FROM stock
GROUP BY center_id, age_band
