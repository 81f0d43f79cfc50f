"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and encoding.

Every operator processes texts of any length without truncation and returns an empty result for empty input. Each
operator's docstring describes how it handles nulls, ties, duplicate rows and extra columns.
"""
