"""Statistical models and forecasts over Silver and Gold data."""
