"""Training, tuning, persistence, scoring and explainability for demand models."""
