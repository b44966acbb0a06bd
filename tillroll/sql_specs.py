"""Reference DuckDB queries that specify the expected output of the jobs.

Most jobs have a ``.sql`` file of the same name next to them. It defines the result as simply as
possible, ignoring scalability, and the tests compare the Spark job's output against it.
"""

from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
SHARED_TERMS_PATH = PACKAGE_FOLDER / "shared_terms.sql"


def find_spec_files() -> dict[str, Path]:
    """Return the SQL spec file paths, keyed by job name."""
    return {path.stem: path for path in sorted(PACKAGE_FOLDER.glob("*/**/*.sql"))}


def load_sql_spec(job_name: str) -> str:
    """Load a job's query with the shared CTEs. It expects views named after the source tables."""
    return with_shared_terms(find_spec_files()[job_name].read_text(encoding="utf-8"))


def with_shared_terms(query: str) -> str:
    """Prepend the shared CTEs (``sales``, ``weekly_prices``, etc.) so a query is self-contained."""
    return (
        f"{SHARED_TERMS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"
    )
