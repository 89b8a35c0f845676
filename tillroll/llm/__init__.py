"""Preparing text for language-model training, on Spark.

Each module holds one operator with its general interface; ``jobs`` applies them to the
``documents`` table. Nothing outside this subpackage imports it.
"""
