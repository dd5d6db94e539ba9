"""Corpus preparation for language-model training.

Each module holds one operator and the job that applies it to a whole
table of a data folder: deduplication (``passages``, ``copies``,
``simhash``), sharding, source mixing, address rules, benchmark
decontamination, web archives, toxicity and quality.  ``corpus_pipeline``
at the top of the repository chains five of them over ``documents``.
"""
