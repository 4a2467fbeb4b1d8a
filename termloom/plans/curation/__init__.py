"""Text matching and machine learning models that help curators find and fix mappings."""
