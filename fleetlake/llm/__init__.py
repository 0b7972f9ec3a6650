"""Preparing text corpora for language-model training.

Each module holds one operation: main-text extraction, language-model scoring,
source mixing, subword encoding, document fingerprints, near-duplicate removal,
repeated passages, toxicity, secrets and vector search. Nothing else in the
library imports this subpackage.
"""
