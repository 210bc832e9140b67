"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or embeddings):
quality scoring, line, passage and near-duplicate removal, fingerprints,
source mixing, packing, token files and nearest-neighbour search.
"""
