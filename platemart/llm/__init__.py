"""Text preprocessing for LLM training: cleaning, deduplication, scoring, tokenisation and storage.

Each module defines DataFrame operators, followed by a query that takes ``(spark, data_dir)`` and applies them to a
whole table. Unless documented otherwise, an operator returns one row per input row, including duplicates, with its
result columns added. These overwrite input columns of the same name, and all other columns pass through unchanged.
Empty input produces empty output.
"""
