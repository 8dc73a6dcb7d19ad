"""DataFrame transformations that are independent of specific tables and storage paths."""
