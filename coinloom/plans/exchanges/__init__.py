"""The exchange dimension, its history, and enrichment of observations with both."""
