"""Ready-made reports and builds over the tables of one collection.

Each takes a session and the folder that holds the tables, and returns a DataFrame. Those that store
something also take an ``output`` folder; without one they use a new folder in the shared workspace.

Beside each module ``x`` lies ``x_sql``, which states the same results in DuckDB's SQL. The tests
compare the two.
"""
