"""Statistical estimation, model fitting and forecasting."""
