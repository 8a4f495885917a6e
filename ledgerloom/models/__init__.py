"""Models for classification, forecasting, peer grouping and anomaly scoring."""
