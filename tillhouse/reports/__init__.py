"""Reports. Each reads ``data_dir``: an export directory, a Bronze layer or, unless noted otherwise, a Gold layer."""
