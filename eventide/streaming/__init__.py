"""Structured Streaming forms of the jobs.

Every query keeps its progress and state in a checkpoint folder, so a stopped
or failed query restarts where it left off without repeating or losing output:
file sinks commit each micro-batch once, and ``foreachBatch`` writers fill a
folder named after the batch id once, so a replayed batch finds its output
already there.
"""
