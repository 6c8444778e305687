-- uses: submissions, routes
SELECT envelope_id,
       CASE WHEN reason = 'malformed_json' THEN 'input'
            WHEN reason IN ('not_text', 'missing_field') THEN 'usage' ELSE 'unexpected' END AS error_class,
       coalesce(reason, 'unrouted') AS reason, sensor_type, envelope_building AS building_id
FROM submissions LEFT JOIN routes USING (sensor_type)
WHERE reason IS NOT NULL OR table_name IS NULL
