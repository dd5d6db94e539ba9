"""topicsift: news-article category classification as Spark jobs.

The package loads articles from document-store exports, CSV files or
Parquet tables, cleans and filters them, turns their text into tokens,
n-grams, hashed and vocabulary term counts and TF-IDF weights, trains and
compares multiclass models on reproducible splits, and scores new text in
batch or as a stream.  Every step is a Spark DataFrame, SQL or MLlib job;
only bounded model state (labels, vocabulary, coefficients) reaches the
Spark driver.

Layout:

* ``functions`` - column expressions: text cleaning, tokens, bigrams.
* ``operators`` - DataFrame operators: filters, splits, features, labels,
  naive Bayes, MLlib models, evaluation.
* ``sources``   - readers and writers: Parquet tables, JSON-lines
  document-store exports, Latin-1 CSV, appends, model folders.
* ``plans``     - the named jobs, one function per job taking
  ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming scoring and featurizing jobs.
"""

__version__ = "0.1.0"
