"""Column expressions for type casting, text cleaning and calendar periods."""
