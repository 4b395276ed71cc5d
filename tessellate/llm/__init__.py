"""Operators that prepare language-model training data from a table of documents.

Each module holds one operator with its own interface; :mod:`tessellate.llm.jobs`
applies them to whole tables.  Nothing else in the library imports this package.
"""
