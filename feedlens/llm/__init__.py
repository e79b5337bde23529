"""Preparation of language-model training data: de-duplication, filtering, mixing, packing, sharding and search.

Every operator takes and returns DataFrames; ``queries`` applies them to the corpus tables.
"""
