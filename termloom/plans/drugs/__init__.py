"""Drug package codes (NDC) in dispensing records."""
