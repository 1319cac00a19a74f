-- include: plans/order_summary
