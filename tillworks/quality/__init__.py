"""Data quality checks, reconciliation and anomaly detection."""
