"""Preparing text for language-model training: cleaning, deduplication, tokens and packing.

Each module holds one operator with a general interface (a DataFrame in, a DataFrame or
files out). :mod:`salesmart.llm.jobs` applies them to the tables of a folder.
"""
