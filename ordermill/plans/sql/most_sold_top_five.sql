SELECT row_number() OVER (
           ORDER BY total_quantity_sold DESC, product_id NULLS FIRST, product_name NULLS FIRST,
                    distribution_center NULLS FIRST
       )::INT AS place, *
FROM (
    -- include: plans/most_sold_products
)
QUALIFY place <= 5
