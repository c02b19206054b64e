"""DataFrame operators: clean-up, deduplication, integrity checks, reports and ordering."""
