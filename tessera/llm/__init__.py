"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface and one query function of
``(spark, data_dir)`` that applies it to its whole table with production settings.
"""
