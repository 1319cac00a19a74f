-- include: sources/landed_cells
, checked AS (
    SELECT file_name, entity, content, is_usable,
           [r FOR r IN required IF r NOT IN coalesce(labels, [])] AS missing,
           list_distinct([l FOR l IN labels IF l <> '' AND l NOT IN required]) AS extra,
           (SELECT count(*) FROM records r WHERE r.file_name = f.file_name) AS record_count
    FROM entity_files f LEFT JOIN headers USING (file_name)
)
SELECT file_name, entity,
       CASE WHEN content IS NULL THEN 'unreadable' WHEN content = '' THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns' WHEN NOT is_usable THEN 'repeated_columns'
            WHEN record_count = 0 THEN 'no_records' ELSE 'ok' END AS status,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       record_count
FROM checked
