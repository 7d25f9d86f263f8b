"""Preparing text for language-model training: filters, deduplication, scans, scoring and packing."""
