"""Structured Streaming jobs: file and event ingest, change merges and
chained curation.

Every stream writes through ``foreachBatch`` into folders it owns: a
micro-batch writes its output under its own batch id (a retry replaces it)
and appends the id to a ledger last, so a batch already in the ledger is
skipped. With the query checkpoint this makes a restart neither lose nor
repeat input.
"""
