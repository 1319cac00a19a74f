-- include: sources/landed_cells
SELECT file_name, entity, min(file_name) OVER (PARTITION BY entity, content) AS same_as,
       record_count
FROM entity_files
JOIN headers USING (file_name)
JOIN (SELECT file_name, count(*) AS record_count FROM records GROUP BY ALL) USING (file_name)
WHERE is_usable
QUALIFY file_name <> same_as
