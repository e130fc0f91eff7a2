"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator on tables of documents, web addresses or
embeddings; :mod:`crmlake.llm.queries` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""
