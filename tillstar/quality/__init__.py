"""Data quality checks for the raw input and the star schema."""
