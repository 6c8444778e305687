-- uses: stored_values
SELECT * FROM stored_values WHERE value IS NOT NULL
