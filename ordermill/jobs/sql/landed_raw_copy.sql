-- include: sources/landed_cells
, types (entity, label, column_type) AS (
    SELECT entity, column_name, column_type FROM declared
    UNION ALL SELECT 'order_items', unnest(['id', 'user_id']), 'bigint'
    UNION ALL SELECT 'order_items',
        unnest(['shipped_at', 'delivered_at', 'returned_at', 'exported_at']), 'timestamp'
    UNION ALL SELECT 'inventory_items', unnest(['created_at', 'sold_at', 'exported_at']), 'timestamp'
    UNION ALL SELECT 'inventory_items', 'cost', 'decimal'
), spellings AS (
    SELECT entity, label, min(trim(heads[list_position(labels, label)], ' ')) AS column_name
    FROM (SELECT *, unnest(labels) AS label FROM headers WHERE is_usable)
    JOIN entity_files USING (file_name)
    WHERE label <> ''
    GROUP BY entity, label
), sizes AS (
    SELECT entity, count(*) AS row_count
    FROM records JOIN headers USING (file_name) WHERE is_usable GROUP BY entity
), filled AS (
    SELECT entity, label, count(*) AS value_count,
           count(*) FILTER (CASE column_type
               WHEN 'bigint' THEN as_bigint IS NULL WHEN 'decimal' THEN as_decimal IS NULL
               WHEN 'double' THEN as_double IS NULL WHEN 'timestamp' THEN as_timestamp IS NULL
           END) AS invalid_count,
           count(*) FILTER (column_type = 'decimal' AND as_decimal IS NOT NULL
                            AND regexp_matches(bare, '\.\d\d0*[1-9]')) AS sub_cent_count
    FROM (SELECT *, labels[column_no] AS label FROM parsed_cells WHERE is_usable)
    LEFT JOIN types USING (entity, label)
    WHERE column_no = list_position(labels, label)
      AND CASE WHEN column_type <> 'string' THEN bare ELSE cell END <> ''
    GROUP BY entity, label
)
SELECT upper(entity) AS table_name, column_name, coalesce(sizes.row_count, 0) AS row_count,
       coalesce(sizes.row_count, 0) - coalesce(value_count, 0) AS null_count,
       coalesce(invalid_count, 0) AS invalid_count, coalesce(sub_cent_count, 0) AS sub_cent_count
FROM spellings LEFT JOIN sizes USING (entity) LEFT JOIN filled USING (entity, label)
