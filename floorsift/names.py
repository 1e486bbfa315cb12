"""Convert names taken from the data into valid Spark identifiers."""

import hashlib
import re
from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """Quote a column or table name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def catalog_name(text: str) -> str:
    """Return a valid database or table name, adding a hash suffix if needed to avoid collisions."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_]*", text):
        return text
    slug = re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_") or "unnamed"
    return f"{slug}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"


def column_names(header: Sequence[str], reserved: Iterable[str] = ()) -> list[str]:
    """Return a unique column name for each header field.

    Spark column names are case-insensitive. When names collide, the first lowercase spelling is
    kept. The others, and any that match a reserved name, are suffixed with their position.
    """
    used_names = {name.lower() for name in reserved}
    names = list(header)
    for position in sorted(
        range(len(names)), key=lambda i: names[i] != names[i].lower()
    ):
        name = names[position] or f"column_{position + 1}"
        while name.lower() in used_names:
            name = f"{name}_{position + 1}"
        used_names.add(name.lower())
        names[position] = name
    return names
