"""Utilities for reading, staging and publishing tables."""
