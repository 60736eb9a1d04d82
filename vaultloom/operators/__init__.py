"""DataFrame transformations that make up the sync pipeline."""
