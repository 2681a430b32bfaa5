"""Distributed algorithms composed from DataFrame operations."""
