SELECT (created_at AT TIME ZONE 'UTC')::DATE AS sale_date, count(*) AS units,
       count(DISTINCT order_id) AS order_count, sum(sale_price)::DOUBLE AS revenue,
       coalesce(max(exported_at) >= TIMESTAMPTZ '2024-12-01 00:00:00+00', false) AS rewritten
FROM order_items
GROUP BY sale_date
