SELECT name AS file_name, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM landing_files
WHERE folder = 'inbox' AND kind = 'file' AND starts_with(name, 'cleaned_') AND content IS NOT NULL
