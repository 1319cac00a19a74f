-- include: plans/most_sold_products
