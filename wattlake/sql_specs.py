"""Reference queries in DuckDB SQL, used to verify job output independently.

The statements live in the ``sql`` directories next to the jobs and read the input tables by name.
They favor clarity over performance. A ``-- uses: a, b`` directive includes other statements as
CTEs, and the macros below implement the text parsing rules.
"""

from __future__ import annotations

import functools
import re
from importlib import resources

from wattlake.functions.hashing import hmac_key_blocks

_FOLDERS = ("plans/sql", "streaming/sql")
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
_TIMESTAMP_TEXT_SQL = f"regexp_extract(@, '{_TIMESTAMP_PATTERN}')"
_TIMESTAMP_VALUE_SQL = (
    f"TRY_CAST({_TIMESTAMP_TEXT_SQL} || substr(':00:00', greatest(length({_TIMESTAMP_TEXT_SQL}) - 12, 1))"
    " AS TIMESTAMP)"
)
_UTC_OFFSET_SQL = (
    r"coalesce(TRY_CAST(regexp_extract(@, 'T[^+-]*\+?(-?\d\d:\d\d) *$', 1) || ':00' AS INTERVAL),"
    " INTERVAL 0 HOUR)"
)
_MACROS = {
    "finite": "CASE WHEN isfinite(@) THEN @ END",
    "fold": "nullif(lower(trim(@, ' ')), '')",
    "parse_number": (
        f"CASE WHEN regexp_full_match(@, ' *{_DECIMAL_PATTERN} *') AND isfinite(TRY_CAST(@ AS DOUBLE))"
        " THEN TRY_CAST(@ AS DOUBLE) END"
    ),
    "parse_wall_clock": f"CASE WHEN regexp_full_match(@, ' *{_TIMESTAMP_PATTERN} *') THEN {_TIMESTAMP_VALUE_SQL} END",
    "parse_instant": (
        f"timezone('UTC', CASE WHEN regexp_full_match(@, ' *{_TIMESTAMP_PATTERN}Z? *') THEN {_TIMESTAMP_VALUE_SQL}"
        rf" WHEN regexp_full_match(@, ' *{_TIMESTAMP_PATTERN}[+-]\d\d:\d\d *') THEN {_TIMESTAMP_VALUE_SQL} - {_UTC_OFFSET_SQL}"
        " END)"
    ),
    "utc_clock": "timezone('UTC', @)",
    "valid_json": "CASE WHEN json_valid(@) THEN CAST(@ AS JSON) END",
    "signature_of": "sha256($outer_key || unhex(sha256($inner_key || coalesce(@, ''::BLOB))))",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    """Return the names of all statements, both job queries and their shared dependencies."""
    return set(_load_statements())


def load_sql(name: str, webhook_secret: str = "") -> str:
    """Load the named statement as a self-contained query."""
    return compose_sql(_load_statements()[name], webhook_secret)


def compose_sql(statement: str, webhook_secret: str = "") -> str:
    """Make a statement self-contained by prepending dependencies as CTEs and expanding macros."""
    if dependencies := _resolve_dependencies(statement):
        ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    expanded_sql = _MACRO_CALL_PATTERN.sub(
        lambda m: _MACROS[m[1]].replace("@", m[2]), statement
    )
    inner_key, outer_key = (
        f"unhex('{block.hex()}')" for block in hmac_key_blocks(webhook_secret)
    )
    return expanded_sql.replace("$inner_key", inner_key).replace(
        "$outer_key", outer_key
    )


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's transitive dependencies in topological order."""
    dependencies: dict[str, str] = {}
    for names in _USES_DIRECTIVE_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = _load_statements()[name]
            dependencies |= {**_resolve_dependencies(sql), name: sql}
    return dependencies


@functools.cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in _FOLDERS
        for file in resources.files("wattlake").joinpath(sql_dir).iterdir()
        if file.name.endswith(".sql")
    }
