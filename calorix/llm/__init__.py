"""Operators for preparing text corpora: cleaning, deduplication, tokenization, packing and search.

Every module takes and returns DataFrames. Work that SQL functions cannot express runs as Arrow
batches inside tasks; Spark does all partitioning, shuffling and sorting.
"""
