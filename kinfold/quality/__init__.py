"""Data quality checks and profiling for raw sources and published models."""
