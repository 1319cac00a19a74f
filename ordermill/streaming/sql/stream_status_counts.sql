WITH latest AS (
    SELECT translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS cleaned, sale_price
    FROM order_items
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY exported_at DESC NULLS LAST, sale_price NULLS LAST, cleaned NULLS LAST
    ) = 1
)
SELECT cleaned AS status, count(*) AS item_count, sum(sale_price)::DOUBLE AS total_amount
FROM latest
GROUP BY cleaned
