-- uses: samples
SELECT *, count(*) OVER period AS samples, avg(value) OVER period AS mean_8h, max(value) OVER period AS max_8h
FROM air
WINDOW period AS (PARTITION BY building_id, measurement_point_id ORDER BY epoch_us(recorded_at)
                  RANGE BETWEEN 28799999999 PRECEDING AND CURRENT ROW)
