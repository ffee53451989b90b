"""Point-in-time model features, computed only from data available before each trip."""
