"""Preparing text corpora for language-model training: filters, deduplication,
decontamination, tokenisation, privacy and vector search over Spark tables."""
