"""Whole jobs that chain the operators: over an exported source estate (``estate``) and over file
tables grouped into schemas (``shared``). Each job takes a Spark session and a folder."""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Reference SQL of the jobs, by job name: what each returns, stated over the source tables.

    The SQL reads the exported tables as views under their file names and uses each job's
    default parameters.
    """
    return {f.stem: f.read_text() for f in sorted(SQL_DIR.glob("*.sql"))}
