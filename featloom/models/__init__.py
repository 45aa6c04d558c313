"""Models trained with Spark, either on a full table or on many time series in parallel."""
