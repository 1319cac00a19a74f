-- The opening of a WITH clause in which the four exports stand for the drive's sound records.
-- include: sources/landed_cells
, sound AS (SELECT * FROM typed_records WHERE NOT is_rejected)
, order_items AS (SELECT * FROM sound WHERE entity = 'order_items')
, inventory_items AS (SELECT * FROM sound WHERE entity = 'inventory_items')
, products AS (SELECT * FROM sound WHERE entity = 'products')
, distribution_centers AS (SELECT * FROM sound WHERE entity = 'distribution_centers')
