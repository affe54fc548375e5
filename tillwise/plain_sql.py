"""What each job returns, stated as plain DuckDB SQL over the raw tables.

The statements lie beside the jobs, in each package's ``sql`` folder. They use self-joins, range joins and global
sorts freely, so they are easy to read and share no technique with the jobs that the tests compare them to.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_TABLES = _PACKAGE / "sources" / "typed_tables.sql"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"

# Shorthands that a statement may apply to a column.
_MACROS = {
    "cents": "TRY_CAST(CAST(@ AS VARCHAR) AS DECIMAL(18, 2))",
    "instant": (
        f"(CASE WHEN regexp_full_match(@, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST(@ AS TIMESTAMP) "
        rf"WHEN regexp_full_match(@, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') "
        "THEN make_timestamp(epoch_us(TRY_CAST(@ AS TIMESTAMPTZ))) END)"
    ),
}


def list_sql_jobs() -> list[str]:
    """The names of the jobs that have a statement."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def load_job_sql(job: str) -> str:
    """The self-contained statement of one job's result."""
    (path,) = _PACKAGE.glob(f"*/sql/{job}.sql")
    return expand_query(path.read_text(encoding="utf-8"))


def expand_query(query: str) -> str:
    """Put the shared typed tables in front of a query and expand the shorthands."""
    text = f"{_SHARED_TABLES.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"
    return re.sub(
        r"\b(cents|instant)\(([\w.]+)\)",
        lambda call: _MACROS[call[1]].replace("@", call[2]),
        text,
    )
