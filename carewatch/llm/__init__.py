"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents or web pages:

* ``warc``: web archives with a two-level capture index;
* ``langid``: language identification with calibrated rejection;
* ``decontaminate``: removal of text that repeats benchmark items;
* ``sharding``: a reproducible shuffle into equal shards;
* ``simhash``: near-duplicate groups by fingerprint distance;
* ``mainhtml``: article text of web pages;
* ``quality``: likelihood-ratio quality filter;
* ``linededup``: removal of repeated runs of lines;
* ``substrings``: removal of repeated byte strings;
* ``mixing``: balanced sampling of sources to target weights.

``queries`` applies each of them to a folder of tables.
"""
