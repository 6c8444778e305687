-- uses: intervals
SELECT sensor_type, building_id, measurement_point_id, previous_at AS gap_start, recorded_at AS gap_end,
       micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM intervals WHERE micros > 3 * usual
