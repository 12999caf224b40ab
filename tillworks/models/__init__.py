"""Segmentation, prediction, forecasting and topic models trained on the cleaned feeds."""
