"""The market report: prices by coin, anomaly flags, regional activity, costs and volumes."""
