"""An independent statement of each exact result in DuckDB SQL, which the tests compare with.

The SQL for a function lies in the ``sql`` folder beside its module, under the function's name. It
is written for plainness, with real pair joins and whole-table windows, and expects the line tables
and the watch list as views. ``sources/sql/typed_lines.sql`` declares what all statements share.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_TYPED_LINES_SQL_PATH = Path(__file__).parent / "sources" / "sql" / "typed_lines.sql"


def has_crosscheck(query: Callable) -> bool:
    """Whether the result of ``query`` is stated in SQL. Estimates and models are not."""
    return _get_sql_path(query).exists()


def build_crosscheck_sql(query: Callable) -> str:
    """One DuckDB statement that gives the rows of ``query``."""
    return prepend_source_definitions(_get_sql_path(query).read_text())


def prepend_source_definitions(statement: str) -> str:
    """Put the shared declarations (``tx``, ``blocks``, ``contracts`` and so on) before SQL."""
    return f"{_TYPED_LINES_SQL_PATH.read_text()}SELECT * FROM (\n{statement}\n)"


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
