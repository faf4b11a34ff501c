"""Preparing text corpora for language-model training: filters, duplicates, mixing, packing, search."""
