"""Readers: the raw folder listing, price-file contents, and staged tables."""
