"""Models trained on staging data: forecasting, price imputation, segmentation and anomaly detection."""
