"""A sales lakehouse on Spark: raw tables, a denormalized wide table, and a star schema with its measures."""
