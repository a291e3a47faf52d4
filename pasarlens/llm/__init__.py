"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator over a table of documents, vectors or web pages;
``queries`` applies them to whole tables with production settings.
"""
