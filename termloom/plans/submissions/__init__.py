"""Jobs for sharing mappings between sites."""
