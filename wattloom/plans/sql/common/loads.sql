-- uses: typed_records
-- The readings of the two feeds whose rows need no envelope parsing.
valid_readings AS (
  SELECT * FROM typed_records ANTI JOIN invalid_inputs USING (feed, id) WHERE sensor_type IN (FROM known_types)),
bulk_readings AS (SELECT * FROM valid_readings WHERE feed = 'bulk'),
decoded_readings AS (
  SELECT * FROM valid_readings
  WHERE feed = 'decoded' AND id IN (SELECT envelope_id FROM decoded_envelopes WHERE building_id <> ''))
