"""Models trained on network traffic: device types, peer groups, load forecasts and outlier scores."""
