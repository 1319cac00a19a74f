-- include: sources/landed_cells
SELECT file_name, id, name, brand, category, department, retail_price
FROM typed_records
WHERE entity = 'products' AND NOT is_rejected
