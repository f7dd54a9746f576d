"""Predefined queries over a directory of archived feed tables. Each is a function taking ``(spark, data_dir)``.

Queries that exercise a job replay the feeds into a fresh landing zone, run the job against a fresh lake, and
return the job's stored output. Both locations are under the session's shared checkpoint directory. Arrays are
returned as comma-separated strings, so that any result can be written as CSV.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
