"""Models fitted to historical warehouse data: forecasts, clusters, factors and anomaly scores."""
