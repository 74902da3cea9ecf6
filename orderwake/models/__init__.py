"""Models trained on order data: segmentation, risk scoring, forecasting and recommendations."""
