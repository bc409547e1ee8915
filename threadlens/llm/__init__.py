"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames: near-duplicate
documents (``simhash``), repeated passages (``passages``), language and quality
scoring (``language``, ``quality``), sub-word encoding (``pieces``), vector search
(``neighbours``, ``inner_product``) and clusters (``centroids``), chat examples
(``chat``), tries of shared conversation beginnings (``prefixes``), source mixing
(``mixing``), licence detection (``licenses``) and url lists (``url_filter``).
``queries`` applies them to the tables of one data folder.
"""
