"""Catalog maintenance: audits, repairs, releases and exports."""
