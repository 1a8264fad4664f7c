"""Structured Streaming jobs that incrementally update stored results as lines and revisions arrive.

Results are independent of batch boundaries, batch order and restarts. This rules out watermarks,
which drop rows depending on arrival order. Instead, each batch is reduced to a partial aggregate
that can be merged with the stored ones in any order.
"""
