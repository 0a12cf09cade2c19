"""Models trained on sales data: segmentation, inactivity and cancellation risk, forecasting and recommendations."""
