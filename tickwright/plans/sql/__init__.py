"""DuckDB statements that state what some jobs return, used to check them.

Each ``<name>.sql`` holds the final statement of one check and may start with
further common table expressions (beginning with a comma); ``feed_prelude.sql``
holds the shared ones (frames, admission, flat trades, closes). The checks
read the landed tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "feed_prelude"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)


def statement(name: str) -> str:
    """The complete DuckDB statement for check ``name``."""
    prelude = "\n".join(line for line in _read(PRELUDE).splitlines()
                        if not line.startswith("--"))
    return "WITH " + prelude.strip() + "\n" + _read(name).strip() + "\n"
