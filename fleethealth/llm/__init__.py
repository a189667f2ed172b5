"""Operators that prepare text corpora for language-model training.

Quality and toxicity scoring, token counts, secret scans, token files, line and document
de-duplication, nearest-vector search and benchmark decontamination, over tables of documents
(``doc_id``, ``text`` and any further columns).
"""
