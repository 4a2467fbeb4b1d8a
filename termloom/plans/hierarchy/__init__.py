"""Jobs that traverse the catalog's relationship graph to any depth."""
