"""Column-level functions: time arithmetic and the JSON codec."""
