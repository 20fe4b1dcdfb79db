"""Structured Streaming jobs: running aggregates and incremental archive ingest.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: every input file is processed in exactly one committed
micro-batch, and each batch's output is written to a place named by its
batch id, so replaying an unfinished batch rewrites instead of duplicating.
"""
