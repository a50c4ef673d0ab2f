"""Analysis pipelines, with one package per subject area.

In each package, ``queries`` contains the entry points, which take a SparkSession and a release
directory; ``jobs`` writes tables to a project area; and the other modules contain DataFrame
transformations. ``sql`` provides reference implementations in plain DuckDB SQL, which the tests
use to verify the results.
"""
