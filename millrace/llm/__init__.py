"""Corpus preparation for language-model training: filtering, scanning,
deduplication, redaction, mixing, packing, archives and vector search."""
