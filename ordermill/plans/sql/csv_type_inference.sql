-- include: sources/landed_cells
, header_cells AS (
    SELECT file_name, generate_subscripts(heads, 1)::INT AS column_no, unnest(heads) AS column_name
    FROM headers
), filled_cells AS (
    SELECT *, regexp_full_match(cell, '[+-]?\d+') AS is_integer,
           cell = bare AND as_timestamp IS NOT NULL AS is_time
    FROM parsed_cells
    WHERE cell IS NOT NULL
)
SELECT file_name, h.column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(is_integer AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_integer AND as_bigint IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?0*\d{1,38}')) THEN 'decimal'
            WHEN bool_and(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'))
                THEN 'double'
            WHEN bool_and(is_time AND length(cell) = 10) THEN 'date'
            WHEN bool_and(is_time) THEN 'timestamp'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM header_cells h LEFT JOIN filled_cells USING (file_name, column_no)
GROUP BY file_name, h.column_no, column_name
