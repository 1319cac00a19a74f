-- include: sources/landed_cells
SELECT file_name, order_id, inventory_item_id, sale_price,
       created_at AT TIME ZONE 'UTC' AS created_at
FROM typed_records
WHERE entity = 'order_items' AND NOT is_rejected
