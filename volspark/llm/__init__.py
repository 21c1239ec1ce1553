"""Preparation of text corpora for training language models: cleaning, deduplication, scans and encoding."""
