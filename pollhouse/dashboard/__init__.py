"""Dashboard metrics, computed over the full input without sampling."""
