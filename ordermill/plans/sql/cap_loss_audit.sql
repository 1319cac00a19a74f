WITH whole AS (
    SELECT order_id, count(*) AS items
    FROM order_items o
    JOIN inventory_items i ON o.inventory_item_id = i.id
    JOIN products p ON i.product_id = p.id
    GROUP BY order_id
), capped AS (
    SELECT order_id, count(*) AS items
    FROM (SELECT * FROM order_items
          ORDER BY order_id NULLS FIRST, inventory_item_id NULLS FIRST LIMIT 50000) o
    JOIN (SELECT * FROM inventory_items
          ORDER BY id NULLS FIRST, product_id NULLS FIRST LIMIT 20000) i
      ON o.inventory_item_id = i.id
    JOIN products p ON i.product_id = p.id
    GROUP BY order_id
)
SELECT CASE WHEN c.items IS NULL THEN 'lost' WHEN c.items = w.items THEN 'complete'
            ELSE 'partial' END AS outcome,
       count(*) AS order_count, sum(w.items)::BIGINT AS full_items,
       coalesce(sum(c.items), 0)::BIGINT AS capped_items
FROM whole w LEFT JOIN capped c ON w.order_id IS NOT DISTINCT FROM c.order_id
GROUP BY outcome
