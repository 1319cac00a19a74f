SELECT * FROM (
    -- include: plans/user_center_distances
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance_km, center_id) = 1
