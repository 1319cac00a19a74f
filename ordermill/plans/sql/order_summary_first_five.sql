SELECT row_number() OVER (ORDER BY order_id NULLS FIRST)::INT AS place, *
FROM (
    -- include: plans/order_summary
)
QUALIFY place <= 5
