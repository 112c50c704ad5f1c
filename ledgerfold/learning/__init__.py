"""Models trained on the journal: posting type suggestions, forecasts and anomaly scores."""
