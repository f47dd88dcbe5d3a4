"""Data quality: cleaning, validation, anomaly rules, profiling and customer identity resolution."""
