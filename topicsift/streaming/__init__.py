"""Structured Streaming jobs: scoring arriving messages, featurizing arriving articles.

Both read a folder of files as a stream and append to a file sink with a
checkpoint.  The sink's commit log and the checkpointed source offsets make
each input file's rows land exactly once, across stops and restarts.
"""
