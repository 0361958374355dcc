"""Statistical models for estimation and prediction."""
