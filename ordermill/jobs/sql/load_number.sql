CASE WHEN exported_at IS NULL OR exported_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1
     WHEN exported_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 2 ELSE 3 END AS first_load
