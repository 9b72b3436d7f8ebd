"""Models trained on sales data: segmentation, pricing, forecasting, recommendation and matching."""
