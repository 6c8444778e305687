-- uses: fields
routes AS (SELECT * FROM sensor_routes WHERE table_name <> '' AND sensor_type IN (FROM known_types))
