"""End-to-end warehouse jobs: ingest, transform, test, refresh and serve."""
