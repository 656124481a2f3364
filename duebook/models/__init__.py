"""Spark ML prediction and segmentation models trained on the portfolio's history."""
