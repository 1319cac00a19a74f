-- include: sources/landed_exports
-- include: plans/most_sold_products
