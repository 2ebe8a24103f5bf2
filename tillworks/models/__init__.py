"""Models trained on shop data: imputation, forecasting, segmentation, recommendations and anomaly detection."""
