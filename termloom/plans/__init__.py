"""End-to-end jobs that read their inputs, run the operators and publish results to the caller's paths.

A failing job raises an exception and does not run its remaining stages.
"""
