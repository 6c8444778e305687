-- uses: deliveries
SELECT receipt_id, position, building_id, measurement_point_id, recorded_at, total_w,
       CASE WHEN stored_min IS NULL THEN 'no_history'
            WHEN total_w < stored_min THEN 'below' WHEN total_w > stored_max THEN 'above' END AS alert,
       stored_min, stored_max
FROM queue_readings
LEFT JOIN (SELECT building_id, measurement_point_id, min(total_w) AS stored_min, max(total_w) AS stored_max
           FROM gems_readings WHERE isfinite(total_w) GROUP BY ALL) USING (building_id, measurement_point_id)
WHERE isfinite(total_w) AND alert IS NOT NULL
