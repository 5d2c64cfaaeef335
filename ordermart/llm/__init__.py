"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, where the
operator is run as a job, a function ``(spark, data_dir) -> DataFrame`` over a
folder of corpus tables (``documents``, ``embeddings``, ``pages``, ``labels``).
"""
