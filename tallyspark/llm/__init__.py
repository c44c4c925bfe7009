"""Preparation of large text corpora for language-model training.

Each module holds one operator on DataFrames of documents, vectors or web
pages; ``jobs`` applies them to a folder of tables.  Nothing outside this
package imports it.
"""
