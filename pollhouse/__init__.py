"""Pollhouse: a Spark warehouse for polled feeds of code-hosting events and ranked news stories."""

__version__ = "0.1.0"
