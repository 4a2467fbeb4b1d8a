"""Spark jobs that sync a clinical vocabulary catalog with a site's local code mappings."""

from termloom.settings import DEFAULT_SETTINGS, SAFE_SETTINGS, SyncSettings

__all__ = ["DEFAULT_SETTINGS", "SAFE_SETTINGS", "SyncSettings"]
