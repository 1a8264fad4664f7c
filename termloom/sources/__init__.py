"""Sources and sinks. Paths may be on any file system that Spark can access.

Nothing in this package deletes or overwrites data. A sink either fails if the path exists or adds a new snapshot.
"""
