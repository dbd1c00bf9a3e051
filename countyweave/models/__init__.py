"""Spark ML models and their input features."""
