"""Corpus preparation for language-model training: filters, de-duplication, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to the stored tables.
"""
