SELECT o.id AS item_id, o.order_id, o.inventory_item_id,
       o.exported_at AT TIME ZONE 'UTC' AS exported_at,
       i.product_id, i.product_distribution_center_id AS center_id, i.id IS NOT NULL AS matched
FROM order_items o
LEFT JOIN inventory_items i
  ON o.inventory_item_id = i.id
 AND abs(epoch_us(o.exported_at) - epoch_us(i.exported_at)) <= 30 * 24 * 3600000000
WHERE o.exported_at IS NOT NULL
