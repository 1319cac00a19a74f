WITH items AS (
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS order_month,
           coalesce(sale_price, 0) AS price,
           (SELECT count(*) FROM inventory_items i WHERE i.id = o.inventory_item_id) AS in_stock,
           (SELECT count(*) FROM inventory_items i JOIN products p ON i.product_id = p.id
            WHERE i.id = o.inventory_item_id) AS in_summary,
           (SELECT count(*) FROM inventory_items i
            LEFT JOIN products p ON i.product_id = p.id
            LEFT JOIN distribution_centers d ON i.product_distribution_center_id = d.id
            WHERE i.id = o.inventory_item_id) AS in_most_sold
    FROM order_items o
)
SELECT order_month, count(*) AS source_rows,
       count(*) FILTER (in_stock = 0) AS no_inventory_rows,
       count(*) FILTER (in_stock > 0 AND in_summary = 0) AS no_product_rows,
       (sum(in_summary) - count(*) FILTER (in_summary > 0))::BIGINT AS multiplied_rows,
       sum(in_summary)::BIGINT AS summary_items,
       sum(greatest(in_most_sold, 1))::BIGINT AS most_sold_units,
       sum(price)::DOUBLE AS source_amount,
       sum(price * in_summary)::DOUBLE AS summary_amount
FROM items
GROUP BY order_month
