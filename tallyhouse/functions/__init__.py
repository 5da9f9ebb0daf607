"""Column expressions for money, time, bucketing, outlier detection and deterministic random draws."""
