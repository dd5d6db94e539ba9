"""Named jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the Parquet tables ``articles``,
``messages``, ``news_csv``, ``lemmas`` and ``lemma_exceptions``.
"""
