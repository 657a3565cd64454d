"""Data quality audits that report and explain dropped, duplicate, unmapped and anomalous records."""
