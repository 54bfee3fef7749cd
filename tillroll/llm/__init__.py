"""Preparing text corpora for language-model training: filtering, near-duplicates, mixing, packing and storage."""
