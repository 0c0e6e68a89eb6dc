"""Operators that prepare text corpora for language-model training: quality
rules, deduplication, language identification, main-text extraction, licence
scans, source mixing and sequence packing.  Nothing else in the library
imports this package."""
