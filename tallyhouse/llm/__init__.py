"""Text preparation for LLM training: archives, extraction, filtering, deduplication, mixing and token files.

The rest of the library does not depend on this package.
"""
