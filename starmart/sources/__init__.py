"""Data sources and sinks: workbooks, Parquet inputs, the warehouse and databases."""
