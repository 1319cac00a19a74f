WITH distances AS (
    SELECT *, min(distance_km) OVER (PARTITION BY user_id) AS nearest_km
    FROM (
        -- include: plans/user_center_distances
    )
)
SELECT d.center_id, count(*) AS item_count, avg(distance_km) AS mean_km,
       avg(nearest_km) AS mean_nearest_km,
       count(*) FILTER (nearest_km < distance_km) AS detour_items
FROM order_items o
JOIN inventory_items i ON o.inventory_item_id = i.id
JOIN distances d ON d.user_id = o.user_id AND d.center_id = i.product_distribution_center_id
GROUP BY d.center_id
