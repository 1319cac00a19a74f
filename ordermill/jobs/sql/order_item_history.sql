WITH states AS (
    SELECT id AS item_id, exported_at AS valid_from, sale_price,
           translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS label
    FROM order_items
    WHERE id IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, exported_at ORDER BY sale_price NULLS LAST, label NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY lag([label, sale_price::VARCHAR]) OVER (PARTITION BY item_id ORDER BY valid_from)
        IS DISTINCT FROM [label, sale_price::VARCHAR]
)
SELECT item_id, (row_number() OVER history)::INTEGER AS version_no, label AS status, sale_price,
       valid_from, lead(valid_from) OVER history AS valid_until
FROM changes
WINDOW history AS (PARTITION BY item_id ORDER BY valid_from)
