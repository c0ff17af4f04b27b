"""Spark ML models for win prediction, score prediction and batting styles."""
