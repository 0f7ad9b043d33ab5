"""Jobs: each reads the stored tables under ``tables_dir`` and returns its result DataFrame."""
