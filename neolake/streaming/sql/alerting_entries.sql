SELECT id, date,
       EXISTS (FROM neo_catalog c WHERE c.id = e.id) AS in_catalog,
       EXISTS (FROM neo_catalog c WHERE c.id = e.id AND c.is_potentially_hazardous) AS catalog_hazardous,
       fetch_id, miss_distance_km
FROM {{sound_feed_entries}} e
WHERE id IS NOT NULL AND lower(trim(orbiting_body, ' ')) = 'earth'
  AND miss_distance_km > 0 AND miss_distance_km <= 7500000
  AND (is_potentially_hazardous OR id IN (SELECT id FROM neo_catalog WHERE is_potentially_hazardous))
