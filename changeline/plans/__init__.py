"""End-to-end jobs: each reads tables or streams, runs the operators and writes its outputs.

Functions named ``*_from_tables`` run a job over a folder that holds the
project's tables as ``<name>.parquet`` files, with the job's fixed settings,
and return the job's result as a DataFrame.
"""

from importlib import resources


def sql_text(name: str) -> str:
    """Expected-result SQL (DuckDB dialect) stored beside the jobs as ``<name>.sql``.

    Each file states what one job returns over the project's tables, written
    independently of the Spark plan; the tests compare the two.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
