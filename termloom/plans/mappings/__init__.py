"""Mapping table maintenance: uploads, history and audits."""
