"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents, conversations or
vectors; :mod:`logloom.llm.queries` applies them to whole tables.
"""
