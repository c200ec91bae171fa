"""Scoring and segmentation models trained with Spark MLlib."""
