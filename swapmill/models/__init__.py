"""Models trained on swap data. Predictions are returned to the caller, never stored as facts."""
