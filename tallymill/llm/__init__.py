"""Operators that turn a raw corpus into training data. Nothing else in the library needs them.

* ``html_text``, ``url_filter``: the main text of web pages, and which addresses to take at all.
* ``language_id``, ``toxicity``: classifiers that are fitted on a bounded sample and score all rows.
* ``jaccard_join``, ``embedding_dedup``: classes of near duplicates, by wording and by meaning.
* ``decontamination``, ``secret_scan``: spans that must not be trained on, and their removal.
* ``byte_bpe``, ``token_store``: token ids, and files of them with access by key.
* ``queries``: each operator bound to a folder of Parquet tables.

The other modules are the data structures that those operators use inside their tasks.
"""
