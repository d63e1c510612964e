"""Models trained on warehouse data: alert likelihood, segmentation and anomaly detection."""
