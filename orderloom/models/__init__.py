"""Forecasting, estimation and segmentation models trained on order history."""
