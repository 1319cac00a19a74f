-- include: sources/landed_exports
, arrived AS (
    SELECT DISTINCT entity FROM entity_files JOIN headers USING (file_name) WHERE is_usable
)
SELECT upper(entity) AS table_name, count(*) FILTER (NOT is_rejected) AS row_count,
       count(*) FILTER (is_rejected) AS rejected_count,
       sum(sale_price) FILTER (NOT is_rejected)::DOUBLE AS control_total
FROM arrived LEFT JOIN typed_records USING (entity)
GROUP BY entity
UNION ALL
SELECT 'MOST_SOLD_PRODUCTS', count(*), 0, sum(total_quantity_sold)::DOUBLE
FROM (
    -- include: plans/most_sold_products
)
HAVING (SELECT count(*) FROM arrived) = 4
UNION ALL
SELECT 'ORDER_SUMMARY', count(*), 0, sum(total_amount::DECIMAL(38, 2))::DOUBLE
FROM (
    -- include: plans/order_summary
)
HAVING (SELECT count(*) FROM arrived WHERE entity <> 'distribution_centers') = 3
