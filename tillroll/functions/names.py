"""Output names for written tables (plain Python: names are not row data)."""

from __future__ import annotations

from tillroll.config import BAD_NAME_CHARS


def output_name(key: str, bad: str = BAD_NAME_CHARS) -> str:
    """Name under which a table is written: words start with a capital, and spaces stand for `_` and for characters in `bad`."""
    return key.translate(dict.fromkeys(map(ord, bad + "_"), " ")).title()
