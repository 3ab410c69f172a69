"""Statistical and ML models for positioning, signal strength, tracks, forecasts and outliers."""
