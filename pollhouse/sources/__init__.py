"""Readers for saved feed responses, Parquet tables and relational databases."""
