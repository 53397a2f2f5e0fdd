"""Models trained on sales and order data: segmentation, risk scoring, forecasting and offers."""
