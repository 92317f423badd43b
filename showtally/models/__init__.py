"""Prediction and segmentation models trained with Spark ML."""
