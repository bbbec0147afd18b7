"""Text preprocessing for LLM training: filtering, deduplication, redaction and sequence packing.

The package is optional. It builds on the library's general helpers, and nothing else in the
library depends on it.
"""
