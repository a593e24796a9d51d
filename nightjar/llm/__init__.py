"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents, vectors or
conversations; :mod:`nightjar.llm.jobs` applies them to a folder of tables.
"""
