-- uses: samples
SELECT * EXCLUDE (around)
FROM (
  SELECT *, list_median(around) AS median_value, list_median([abs(near - median_value) FOR near IN around]) AS mad
  FROM (SELECT *, list(value) OVER (PARTITION BY building_id, measurement_point_id ORDER BY recorded_at
                                    ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS around
        FROM air))
WHERE len(around) = 7 AND mad > 0 AND abs(value - median_value) > 5 * 1.4826 * mad
