-- include: sources/landed_exports
-- include: plans/order_summary
