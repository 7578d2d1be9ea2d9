"""Business reports: dashboard metrics, drill-downs, trends and approximate aggregates."""
