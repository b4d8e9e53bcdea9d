"""Data quality checks for source responses, the raw archive and the core layer."""
