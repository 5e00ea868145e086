"""Batch jobs and reports, organized by tier.

In each package, the topic modules take DataFrames or paths, `queries` runs them on a data folder, and `sql`
provides equivalent DuckDB SQL that the tests use as a reference.
"""
