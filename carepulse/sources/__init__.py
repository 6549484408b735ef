"""Typed readers and writers for the clinic tables."""
