"""Input schemas, readers, cleaning loaders and table writers."""
