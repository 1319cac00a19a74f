SELECT 'order_items' AS table_name, id, count(*) AS row_count, count(DISTINCT t) AS versions
FROM order_items t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'inventory_items', id, count(*), count(DISTINCT t)
FROM inventory_items t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'products', id, count(*), count(DISTINCT t)
FROM products t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'distribution_centers', id, count(*), count(DISTINCT t)
FROM distribution_centers t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
