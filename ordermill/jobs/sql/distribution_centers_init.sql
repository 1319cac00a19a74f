SELECT id::INT AS id, name, latitude, longitude
FROM (SELECT * FROM distribution_centers UNION ALL SELECT * FROM distribution_centers) twice
WHERE twice.id BETWEEN -2147483648 AND 2147483647 AND length(name) <= 100
  AND coalesce(isfinite(latitude), true) AND coalesce(isfinite(longitude), true)
