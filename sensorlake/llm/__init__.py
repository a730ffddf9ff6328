"""Preparing text corpora for language-model training: filters, duplicates, personal data, mixing, tokens.

Every operator takes a DataFrame of documents (an id column and a text column)
and returns a DataFrame keyed by that id. ``sensorlake.llm.jobs`` applies them
to the tables of a data folder.
"""
