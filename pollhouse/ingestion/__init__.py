"""Validate feed records and load them into warehouse tables with audit logging."""
