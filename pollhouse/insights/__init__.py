"""Analytics beyond the dashboard: trends, ingestion health, approximate aggregates, graph analysis and ML models."""
