"""Detector training, inference and explainability."""
