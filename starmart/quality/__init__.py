"""Data quality checks and suggested repairs for the raw layer and the star schema."""
