"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame steps plus a job ``(spark, root)``
that applies it to a whole table under ``root``. Nothing else in the library
imports this package.
"""
