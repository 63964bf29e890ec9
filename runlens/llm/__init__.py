"""Preparation of text corpora for language-model training.

Each module holds one operator as DataFrame functions, and next to it the job
``name(spark, data_dir)`` that applies the operator to a whole input table.
Nothing outside this subpackage imports it.
"""
