"""Models trained on the stored readings: meter similarity, baselines, forecasts, anomalies and occupancy."""
