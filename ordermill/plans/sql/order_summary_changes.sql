WITH published AS (
    SELECT order_id, count(*) AS items, sum(sale_price)::DOUBLE AS amount
    FROM order_items o
    JOIN inventory_items i ON o.inventory_item_id = i.id
    JOIN products p ON i.product_id = p.id
    WHERE coalesce(o.exported_at < TIMESTAMPTZ '2024-12-01 00:00:00+00', true)
      AND coalesce(i.exported_at < TIMESTAMPTZ '2024-12-01 00:00:00+00', true)
    GROUP BY order_id
), reloaded AS (
    -- include: plans/order_summary
)
SELECT r.order_id, CASE WHEN p.items IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       p.items AS old_items, r.total_items AS new_items,
       p.amount AS old_amount, r.total_amount AS new_amount
FROM reloaded r LEFT JOIN published p ON r.order_id IS NOT DISTINCT FROM p.order_id
WHERE p.items IS DISTINCT FROM r.total_items
