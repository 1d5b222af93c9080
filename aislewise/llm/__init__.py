"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they pass all other columns through, overwrite input columns that share a name
with an output column, and return an empty DataFrame with the usual schema for empty input.

* Filtering: ``language``, ``quality_rules``, ``quality_model``, ``secret_scan``.
* Deduplication and overlap detection: ``line_dedup``, ``jaccard``, ``decontamination``.
* Dataset assembly: ``warc``, ``token_counts``, ``mixing``.
"""
