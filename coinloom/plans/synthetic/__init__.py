"""Reproducible synthetic datasets of any size."""
