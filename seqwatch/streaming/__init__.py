"""Continuous and scheduled incremental versions of the matching jobs."""
