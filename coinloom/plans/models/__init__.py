"""Models fitted to the observations. Predictive models use a time-based train/test split."""
