"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame; the
jobs in ``fleetpay.llm.jobs`` apply them to a folder of tables.
"""
