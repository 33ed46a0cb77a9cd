-- Without the entry that raised each alert, which depends on the order of arrival.
SELECT DISTINCT id, date, in_catalog, catalog_hazardous FROM {{alerting_entries}}
