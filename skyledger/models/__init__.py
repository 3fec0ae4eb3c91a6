"""Models trained on the silver layer: temperature forecast, rain probability, weather types and outlier detection."""
