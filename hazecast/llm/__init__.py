"""Prepare text corpora for language-model training: filter, deduplicate, format, pack and shard.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows, including
duplicates, treat null text as empty, and overwrite input columns that share a name with an output column.
"""
