"""Training data preparation for language models: filtering, deduplication, scoring, mixing, packing and archives.

The rest of the library does not depend on this package. It additionally requires `tokenizers` and `xxhash`.
"""
