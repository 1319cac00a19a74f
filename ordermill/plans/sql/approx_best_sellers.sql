SELECT i.product_id, count(*) AS approx_units, sum(count(*)) OVER ()::BIGINT AS total_units
FROM order_items o JOIN inventory_items i ON o.inventory_item_id = i.id
WHERE i.product_id IS NOT NULL
GROUP BY i.product_id
QUALIFY approx_units * 200 >= total_units
