"""Weather telemetry on Spark: from provider responses to clean, scored and served tables."""

__version__ = "0.1.0"
