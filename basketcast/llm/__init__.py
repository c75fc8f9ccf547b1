"""Operators that prepare text for training language models, as distributed Spark jobs.

Each module holds one operator with a general interface over any table of documents
(``doc_id``, ``text``); :mod:`basketcast.llm.jobs` applies them to a folder of tables.
"""
