"""Jobs that apply mappings to clinical records and measure mapping usage."""
