SELECT id, name, absolute_magnitude_h, is_potentially_hazardous, est_diameter_min, est_diameter_max,
       n_close_approaches, fetch_id, page_no
FROM {{current_catalog_entries}}
