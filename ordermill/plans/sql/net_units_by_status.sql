WITH items AS (
    SELECT i.product_id,
           CASE WHEN bool_or(lower(trim(o.status, ' ')) = 'returned') THEN 'returned'
                WHEN bool_or(lower(trim(o.status, ' ')) = 'cancelled') THEN 'cancelled'
                ELSE 'net' END AS fate
    FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
    WHERE o.id IS NOT NULL AND i.product_id IS NOT NULL
    GROUP BY i.product_id, o.id
)
SELECT product_id, count(*) AS gross_units,
       count(*) FILTER (fate = 'cancelled') AS cancelled_units,
       count(*) FILTER (fate = 'returned') AS returned_units,
       count(*) FILTER (fate = 'net') AS net_units,
       returned_units / nullif(gross_units - cancelled_units, 0) AS return_rate
FROM items
GROUP BY product_id
