-- A refresh leaves the star as a rebuild would.
SELECT * FROM {{warehouse_build}}
