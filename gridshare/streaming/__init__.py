"""Continuous ingest of landed pages and refresh of the marts."""
