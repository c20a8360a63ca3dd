"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a ``*_job(spark, root)`` function
that applies it to a whole lake folder. Tokenizer files are named by path or looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""
