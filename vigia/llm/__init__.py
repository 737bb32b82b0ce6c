"""Preparing text corpora for language-model training.

Scans (secrets, licences, toxicity), deduplication (exact, near, repeated
passages), benchmark decontamination, language-model scoring, language
identification, token counts, source mixing, and audits of filters and sources.  Every operator takes and returns DataFrames of documents
(``doc_id``, ``text``, ``source`` and any further columns).
"""
