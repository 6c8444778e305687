SELECT *, count(*) AS copies FROM gems_readings GROUP BY ALL
