"""Reference SQL for the models, written for DuckDB over the raw tables as views.

Each query has a ``.sql`` file in the ``sql`` folder of its package. Files may name a
shared block of common table expressions as ``{block}`` (or ``{package.block}`` for a
block of another package); ``load`` fills those in from the named files. Tests run the SQL with DuckDB and compare it with
the Spark result.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _read(folder: Path, name: str) -> str:
    return (folder / f"{name}.sql").read_text()


def load(package: str, name: str) -> str:
    """The complete SQL text of ``name`` in ``tillroll/<package>/sql``."""
    folder = _ROOT / package / "sql"
    text = _read(folder, name)

    def fill(m: re.Match) -> str:
        ref = m.group(1)
        pkg, _, block = ref.rpartition(".")
        src = _ROOT / pkg / "sql" if pkg else folder
        return "\n".join(line for line in _read(src, block).splitlines() if not line.startswith("--"))

    return re.sub(r"\{([\w.]+)\}", fill, text)


def available(package: str) -> list[str]:
    """Names of the complete queries of a package (blocks start with a comment line)."""
    folder = _ROOT / package / "sql"
    out = []
    for p in sorted(folder.glob("*.sql")):
        if not p.read_text().startswith("--"):
            out.append(p.stem)
    return out
