"""Bronze layer: raw copies of the operational tables, kept current by full reloads and upserts."""
