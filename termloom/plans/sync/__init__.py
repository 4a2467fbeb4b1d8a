"""Catalog sync jobs: full runs, individual steps and dry runs."""
