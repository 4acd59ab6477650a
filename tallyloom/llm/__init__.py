"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or pages) and keeps its own general
interface; :mod:`tallyloom.llm.queries` applies them to a folder of tables. Nothing outside this
package imports it.
"""
