"""Price time series and comparisons across exchanges and coins."""
