WITH places AS (
    SELECT * FROM (
        SELECT 'user' AS kind, id, latitude, longitude FROM shop_users
        UNION ALL SELECT 'center', id, latitude, longitude FROM distribution_centers
    )
    WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT isnan(latitude + longitude)
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY latitude, longitude) = 1
)
SELECT u.id AS user_id, c.id AS center_id,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.latitude - u.latitude) / 2), 2)
           + cos(radians(u.latitude)) * cos(radians(c.latitude))
               * pow(sin(radians(c.longitude - u.longitude) / 2), 2)))) AS distance_km
FROM places u, places c
WHERE u.kind = 'user' AND c.kind = 'center'
