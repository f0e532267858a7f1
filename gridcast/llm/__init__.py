"""Training-data operators: near-duplicates, repeated lines, filters, token files and packing."""
