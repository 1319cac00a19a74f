SELECT row_number() OVER (ORDER BY order_id NULLS FIRST) AS row_no, *
FROM (
    -- include: plans/order_summary
)
