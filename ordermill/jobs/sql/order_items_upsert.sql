SELECT id, order_id, inventory_item_id, status, sale_price,
       o.created_at AT TIME ZONE 'UTC' AS created_at,
       o.exported_at AT TIME ZONE 'UTC' AS exported_at
FROM order_items o
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY o.exported_at DESC NULLS LAST, sale_price NULLS LAST, status NULLS LAST,
             order_id NULLS LAST, inventory_item_id NULLS LAST, o.created_at NULLS LAST
) = 1
