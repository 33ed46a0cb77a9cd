SELECT id, f.day AS approach_day, f.velocity_kph, f.miss_distance_km, f.orbiting_body,
       if(c.id IS NULL, l.name, c.name) AS name,
       if(c.id IS NULL, l.is_potentially_hazardous, c.is_potentially_hazardous) AS is_potentially_hazardous,
       c.absolute_magnitude_h, c.id IS NOT NULL AS in_catalog
FROM {{newest_approaches}} f
JOIN {{dim_object_latest}} l USING (id)
LEFT JOIN {{newest_catalog_rows}} c USING (id)
