"""Lightweight statistical models of sales data, fitted from Spark aggregates."""
