"""Operators that prepare text and vectors for training language models.

Each module holds one operator on Spark DataFrames. ``queries`` applies them to whole tables and
``corpus_pipeline`` at the top of the repository chains five of them.
"""
