"""Risk model training, tuning and persistence."""
