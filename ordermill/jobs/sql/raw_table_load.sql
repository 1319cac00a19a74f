WITH cells AS (
    SELECT 'DISTRIBUTION_CENTERS' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM distribution_centers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'PRODUCTS' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'INVENTORY_ITEMS' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ORDER_ITEMS' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), table_columns AS (
    SELECT 'DISTRIBUTION_CENTERS' AS table_name, column_name FROM (DESCRIBE distribution_centers)
    UNION ALL
    SELECT 'PRODUCTS' AS table_name, column_name FROM (DESCRIBE products)
    UNION ALL
    SELECT 'INVENTORY_ITEMS' AS table_name, column_name FROM (DESCRIBE inventory_items)
    UNION ALL
    SELECT 'ORDER_ITEMS' AS table_name, column_name FROM (DESCRIBE order_items)
)
SELECT table_name, column_name, count(c.column_name) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM table_columns LEFT JOIN cells c USING (table_name, column_name)
GROUP BY table_name, column_name
