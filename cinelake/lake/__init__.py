"""Data lake management: catalog, object listings, and mirror sync and verification."""
