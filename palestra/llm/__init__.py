"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames and, at its end, the ready-to-run job ``job(spark, root)``
over the tables below ``root``.
"""
