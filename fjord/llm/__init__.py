"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames: token counts per section,
curve-ordered shards, a weakly supervised quality filter, near-duplicate search,
repeated-line removal, chat formatting, benchmark decontamination, nearest-neighbour
search, a content-addressed web archive and sequence packing. `queries` applies them
to the corpus tables.
"""
