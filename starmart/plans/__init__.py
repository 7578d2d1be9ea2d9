"""Batch jobs that load the raw layer, build the star schema from it, and keep both up to date."""
