"""DuckDB reference queries for each job's expected output, over views named after the source tables.

The queries share no code with the jobs, and the tests compare their results. A query can include a
common table expression from the ``parts`` directory with a ``$<name>`` placeholder.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\$([a-z_]+)")


def expand_fragments(sql: str) -> str:
    """Recursively replace each ``$<name>`` placeholder with the matching SQL fragment."""
    return _FRAGMENT_PATTERN.sub(
        lambda match: load_statement(f"parts/{match[1]}").strip(), sql
    )


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its fragments."""
    return expand_fragments(
        files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
    )
