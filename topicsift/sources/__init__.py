"""Readers and writers for article tables, exports, sinks and models."""
