"""Text corpus preprocessing for language model training.

The rest of the library does not import this package. Its operators take and return DataFrames, and
fall into two categories.

Row-wise operators (scoring, token counting, encoding, fingerprinting) add columns to every input
row, including duplicates and rows with null ids. Other columns pass through, except that a column
with the same name as an output column is overwritten.

Cross-row operators (deduplication, packing, search) identify rows by an integer id. Rows with a null
id are ignored, and rows that share an id are deduplicated; see ``tables.deduplicate_by_key``.

All operators treat null text as empty, process texts in full, and return empty output for empty input.
"""
