"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``)
or web pages. The text work runs on Arrow batches inside Spark tasks as array
operations over the raw UTF-8 bytes (:mod:`tessera.llm.text_arrays`); Spark
partitions, shuffles and joins everything that has to meet.
"""
