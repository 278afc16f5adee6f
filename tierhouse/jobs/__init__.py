"""Built-in jobs that run against a directory of raw inputs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables use a new
warehouse in the cluster's shared directory. Where a job can be expressed in SQL, ``sql/<job>.sql``
provides a DuckDB reference query that shares no code with the job.
"""

from importlib import resources


def expected_sql(job_name: str) -> str:
    """Return a job's DuckDB reference query, which reads from views named after the inputs."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
