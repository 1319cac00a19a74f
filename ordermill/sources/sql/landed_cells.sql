-- The opening of a WITH clause: the drive's entity files, cut into headers, records and cells.
WITH declared (entity, column_name, column_type, is_required) AS (
    VALUES ('order_items', 'order_id', 'bigint', true),
           ('order_items', 'inventory_item_id', 'bigint', true),
           ('order_items', 'sale_price', 'decimal', true),
           ('order_items', 'created_at', 'timestamp', true),
           ('inventory_items', 'id', 'bigint', true),
           ('inventory_items', 'product_id', 'bigint', true),
           ('inventory_items', 'product_distribution_center_id', 'bigint', true),
           ('products', 'id', 'bigint', true),
           ('products', 'name', 'string', true),
           ('products', 'brand', 'string', false),
           ('products', 'category', 'string', false),
           ('products', 'department', 'string', false),
           ('products', 'retail_price', 'decimal', false),
           ('distribution_centers', 'id', 'bigint', true),
           ('distribution_centers', 'name', 'string', true),
           ('distribution_centers', 'latitude', 'double', true),
           ('distribution_centers', 'longitude', 'double', true)
), entity_files AS (
    SELECT name AS file_name, entity, required, content
    FROM landing_files
    JOIN (SELECT entity, list(column_name) AS required FROM declared WHERE is_required GROUP BY ALL)
      ON starts_with(name, 'cleaned_' || entity)
    WHERE folder = 'inbox' AND kind = 'file' AND ends_with(name, '.csv')
), file_lines AS (
    SELECT file_name, entity, required, generate_subscripts(texts, 1) AS line_no,
           regexp_replace(unnest(texts), '\r$', '') AS line
    FROM (SELECT *, string_split(content, chr(10)) AS texts FROM entity_files WHERE content <> '')
), split_lines AS (
    SELECT *, [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
               FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM file_lines
), headers AS (
    SELECT file_name, cells AS heads,
           [translate(trim(c, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR c IN cells] AS labels,
           list_sort([l FOR l IN labels IF l IN required]) = list_sort(required) AS is_usable
    FROM split_lines
    WHERE line_no = 1
), records AS (
    SELECT file_name, entity, line_no, cells FROM split_lines WHERE line_no > 1 AND line <> ''
), all_cells AS (
    SELECT file_name, entity, line_no, is_usable, labels,
           generate_subscripts(labels, 1) AS column_no,
           nullif(unnest(list_resize(cells, len(labels))), '') AS cell
    FROM records JOIN headers USING (file_name)
), parsed_cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.0+)?')
                THEN try_cast(split_part(bare, '.', 1) AS BIGINT) END AS as_bigint,
           CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
                THEN try_cast(bare AS DECIMAL(18, 2)) END AS as_decimal,
           CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
                THEN try_cast(bare AS DOUBLE) END AS as_double,
           CASE WHEN bare NOT LIKE '0000%' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d'
                    || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( UTC|Z|[+-]\d\d:\d\d)?)?')
                THEN CASE WHEN regexp_full_match(bare, '.*(Z|[+-]\d\d:\d\d)')
                          THEN try_cast(bare AS TIMESTAMPTZ)
                          ELSE try_cast(bare AS TIMESTAMP) AT TIME ZONE 'UTC' END
           END AS as_timestamp
    FROM (SELECT *, trim(cell, ' ') AS bare FROM all_cells)
), declared_cells AS (
    SELECT c.*, d.column_name,
           coalesce(d.is_required AND bare <> '' AND CASE d.column_type
               WHEN 'bigint' THEN as_bigint IS NULL WHEN 'decimal' THEN as_decimal IS NULL
               WHEN 'double' THEN as_double IS NULL WHEN 'timestamp' THEN as_timestamp IS NULL
           END, false) AS is_invalid
    FROM parsed_cells c
    JOIN declared d ON c.entity = d.entity AND c.labels[c.column_no] = d.column_name
    WHERE is_usable AND column_no = list_position(labels, d.column_name)
), typed_records AS (
    SELECT entity, file_name, line_no, bool_or(is_invalid) AS is_rejected,
           max(as_bigint) FILTER (column_name = 'id') AS id,
           max(as_bigint) FILTER (column_name = 'order_id') AS order_id,
           max(as_bigint) FILTER (column_name = 'inventory_item_id') AS inventory_item_id,
           max(as_bigint) FILTER (column_name = 'product_id') AS product_id,
           max(as_bigint) FILTER (column_name = 'product_distribution_center_id')
               AS product_distribution_center_id,
           max(as_decimal) FILTER (column_name = 'sale_price') AS sale_price,
           max(as_decimal) FILTER (column_name = 'retail_price') AS retail_price,
           max(as_timestamp) FILTER (column_name = 'created_at') AS created_at,
           max(cell) FILTER (column_name = 'name') AS name,
           max(cell) FILTER (column_name = 'brand') AS brand,
           max(cell) FILTER (column_name = 'category') AS category,
           max(cell) FILTER (column_name = 'department') AS department
    FROM declared_cells
    GROUP BY entity, file_name, line_no
)
