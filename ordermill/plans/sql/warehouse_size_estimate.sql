WITH most_sold AS (
    -- include: plans/most_sold_products
), summary AS (
    -- include: plans/order_summary
), measured (table_name, row_count, column_count, text_bytes) AS (
    SELECT 'ORDER_ITEMS', count(*), 11, sum(strlen(status)) FROM order_items
    UNION ALL
    SELECT 'INVENTORY_ITEMS', count(*), 7, 0 FROM inventory_items
    UNION ALL
    SELECT 'PRODUCTS', count(*), 6, sum(strlen(concat(name, brand, category, department)))
    FROM products
    UNION ALL
    SELECT 'DISTRIBUTION_CENTERS', count(*), 4, sum(strlen(name)) FROM distribution_centers
    UNION ALL
    SELECT 'MOST_SOLD_PRODUCTS', count(*), 4, sum(strlen(concat(product_name, distribution_center)))
    FROM most_sold
    UNION ALL
    SELECT 'ORDER_SUMMARY', count(*), 6, 0 FROM summary
)
SELECT table_name, row_count,
       (8 * (column_count + 1) * row_count + coalesce(text_bytes, 0))::BIGINT AS size_bytes,
       size_bytes / (200 * 1024 * 1024) AS quota_share
FROM measured
