-- uses: steps
SELECT building_id, measurement_point_id, left(measure, 1) AS phase, min(recorded_at) AS started_at, kind,
       max(recorded_at) AS ended_at, count(*) AS samples, CASE kind WHEN 'dip' THEN min(value) ELSE max(value) END AS worst_v,
       last(next_at ORDER BY recorded_at) AS recovered_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY building_id, measurement_point_id, measure ORDER BY recorded_at)
          - row_number() OVER (PARTITION BY building_id, measurement_point_id, measure, kind ORDER BY recorded_at) AS run
  FROM (SELECT *, CASE WHEN value < 198 THEN 'dip' WHEN value > 242 THEN 'swell' END AS kind
        FROM steps WHERE measure IN ('r_v', 's_v', 't_v')))
WHERE kind IS NOT NULL GROUP BY building_id, measurement_point_id, measure, kind, run
