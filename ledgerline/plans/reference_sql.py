"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<job>.sql`` file computes the same result as the job of that name
over the stored tables registered as views. Tests run both and compare. A
file may include a shared fragment, as ``{{seat_map}}``.
"""

from __future__ import annotations

from importlib import resources

_DIR = resources.files("ledgerline.plans") / "sql"


def _fragment(name: str) -> str:
    return (_DIR / f"_{name}.sql").read_text()


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    for frag in ("seat_map", "appointments", "billing_entries"):
        text = text.replace("{{" + frag + "}}", "(" + _fragment(frag) + ")")
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in _DIR.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
