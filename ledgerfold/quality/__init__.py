"""Data quality checks that diagnose missing, duplicated or mislabelled data."""
