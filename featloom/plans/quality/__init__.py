"""Data quality checks on sales data before training: validation rules, profiling and drift detection."""
