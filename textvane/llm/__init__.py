"""Corpus preparation for language model training: filtering, deduplication, scanning, mixing, packing and search.

Operators select only the columns they need, so extra input columns never collide with internal ones. Null text is
treated as an empty string, texts are processed in full, and empty input produces an empty result.
"""
