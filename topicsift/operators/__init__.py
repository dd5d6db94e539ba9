"""DataFrame operators of the classification jobs."""
