"""Analytics on stored readings: energy consumption, power quality, heating, gas and indoor air quality."""
