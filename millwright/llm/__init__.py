"""LLM training data preparation: filtering, deduplication, decontamination, archive handling and tokenization.

Nothing else in the library depends on this package. In addition to the core dependencies, it requires ``regex``,
``xxhash`` and ``zstandard``.
"""
