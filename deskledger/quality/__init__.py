"""Data-quality rules for the sources and for the labels derived from them."""
