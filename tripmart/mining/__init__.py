"""Route clustering and anomaly detection."""
