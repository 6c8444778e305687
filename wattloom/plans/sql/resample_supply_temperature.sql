-- uses: steps
SELECT building_id, measurement_point_id, grid_at,
       CASE WHEN grid_at = recorded_at THEN value
            ELSE value + (next_value - value) * (epoch_us(grid_at) - epoch_us(recorded_at)) / gap END AS supply_temperature,
       grid_at > recorded_at AS interpolated
FROM (SELECT *, epoch_us(next_at) - epoch_us(recorded_at) AS gap,
             time_bucket(INTERVAL 15 MINUTE, recorded_at) + to_minutes(unnest(range(0, 135, 15))) AS grid_at
      FROM steps WHERE measure = 'supply_temperature')
WHERE grid_at = recorded_at OR (grid_at > recorded_at AND grid_at < next_at AND gap <= 7200e6)
