"""Training, scoring, tuning and persistence of global forecasting models shared by all series."""
