WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest(list_transform(range(len(words) - size + 1),
                                 lambda i: array_to_string(words[i + 1:i + size], ' '))) AS passage
    FROM texts WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1),
                                 lambda i: array_to_string(words[i + 1:i + size], ' '))) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE side = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM runs JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE side = 'document'
