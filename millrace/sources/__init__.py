"""Readers: tables, staged files, landed extracts and API records."""
