"""Structured Streaming versions of the incremental jobs: panels, sales and listing pages."""
