WITH RECURSIVE sightings AS (
  SELECT DISTINCT building_id, measurement_point_id, recorded_at, kwh_sum FROM gems_readings WHERE isfinite(kwh_sum) AND kwh_sum > 0),
links AS (
  SELECT building_id, a.measurement_point_id AS one, b.measurement_point_id AS other
  FROM sightings a JOIN sightings b USING (building_id, recorded_at, kwh_sum)
  GROUP BY ALL HAVING count(DISTINCT recorded_at) >= 3),
reached AS (
  SELECT DISTINCT building_id, measurement_point_id, measurement_point_id AS peer FROM gems_readings
  UNION
  SELECT r.building_id, measurement_point_id, other FROM reached r JOIN links l ON l.building_id = r.building_id AND one = peer)
SELECT building_id, measurement_point_id, min(peer) AS meter_id, count(*) AS group_size FROM reached GROUP BY ALL
