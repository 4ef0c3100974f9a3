"""Table I/O: declared schemas, readers and the output store."""
