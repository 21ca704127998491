"""Structured Streaming jobs: file ingestion and micro-batch merges.

Every job writes through ``foreachBatch`` into storage it owns, with the
query checkpoint kept beside the output. A batch's output location is
derived from its ``batch_id``, and a merge reads only state committed before
that batch, so a batch replayed after a failure rewrites the same result and
never merges twice.
"""
