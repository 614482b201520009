"""Plain DuckDB statements of what the queries return, against which they are tested.

Each lies beside its query as ``<query name>.sql`` and favours being obviously right over being
fast. It reads the dataset's tables by name, and may use the shared views below.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent


def equivalent_sql() -> dict[str, str]:
    """A self-contained SELECT statement for every query that has one."""
    paths = [
        path
        for part in ("plans", "streaming")
        for path in (_PACKAGE / part).rglob("*.sql")
    ]
    return {
        path.stem: with_shared_views(path.read_text("utf-8")) for path in sorted(paths)
    }


def with_shared_views(query: str) -> str:
    """Put the definitions of the shared views that a statement uses in front of it."""
    used: list[str] = []
    for name, view in reversed(_load_shared_views().items()):
        if re.search(rf"\b{name}\b", "".join([query, *used])):
            used.insert(0, f"{name} AS (\n{view})")
    return f"WITH {', '.join(used)}\nSELECT * FROM (\n{query})" if used else query


@cache
def _load_shared_views() -> dict[str, str]:
    """The views by name; each uses only those before it."""
    records, typed, versions = (
        (_PACKAGE / f"{name}.sql").read_text("utf-8")
        for name in (
            "sources/csv_records",
            "operators/typed_fields",
            "operators/ranked_versions",
        )
    )
    return {
        "csv_records": records.replace("$files", "%.csv"),
        "typed_uploads": typed.replace(
            "$source", f"({records.replace('$files', '%.csv%')})"
        ),
        "typed_records": typed.replace("$source", "csv_records"),
        "typed_incidents": typed.replace("$source", "incidents"),
        "typed_updates": typed.replace(
            "$source", "(SELECT DISTINCT * FROM incident_updates)"
        ),
        "ranked_versions": versions,
    }
