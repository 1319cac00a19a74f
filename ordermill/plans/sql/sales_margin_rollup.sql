SELECT (3 - grouping(department) - grouping(category) - grouping(brand))::INT AS depth,
       department, category, brand, count(*) AS units, count(DISTINCT order_id) AS order_count,
       sum(sale_price)::DOUBLE AS revenue, sum(sale_price::DECIMAL(38, 2) - cost)::DOUBLE AS margin
FROM order_items o
LEFT JOIN inventory_items i ON o.inventory_item_id = i.id
LEFT JOIN products p ON i.product_id = p.id
GROUP BY ROLLUP (department, category, brand)
HAVING count(*) > 0
