"""Preparing text corpora for training language models.

Operators on tables of documents, embeddings, pages and conversations:
de-duplication, quality scoring, source mixing, packing, sharding, URL
filtering, chat formatting and token counts.  Each operator is a function
from DataFrames to a DataFrame; ``queries`` applies them to whole tables.
"""
