"""Silver layer: a cleaned, denormalized wide table with one row per order line."""
