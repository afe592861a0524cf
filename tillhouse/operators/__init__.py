"""DataFrame operations that Spark lacks, or whose naive form does not scale to skewed keys or large tables."""
