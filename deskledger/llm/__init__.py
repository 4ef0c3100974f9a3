"""Operators that turn raw web text into training data for language models.

Documents are rows with ``doc_id`` and ``text``, and pages are rows with ``page_id``, ``url`` and
``html``. Operators process texts without truncation. Those that add columns overwrite input columns
with the same names and preserve all others, regardless of name. Empty input produces empty output.

Intermediate tables are written to new directories under ``spark.checkpoint.dir``, so completed
steps survive executor loss. Returned DataFrames read from those directories, so delete them only
after the results have been written.
"""
