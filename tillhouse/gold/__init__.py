"""Gold layer: the star schema and incremental maintenance of its tables."""
