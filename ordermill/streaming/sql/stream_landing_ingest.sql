-- include: sources/landed_cells
SELECT file_name, count(*) FILTER (NOT is_rejected) AS loaded_rows,
       count(*) FILTER (is_rejected) AS rejected_rows,
       sum(sale_price) FILTER (NOT is_rejected)::DOUBLE AS loaded_amount,
       max(created_at) FILTER (NOT is_rejected) AT TIME ZONE 'UTC' AS last_created_at
FROM typed_records
WHERE entity = 'order_items'
GROUP BY file_name
