"""DataFrame transformations. Each takes the key columns that identify a series."""
