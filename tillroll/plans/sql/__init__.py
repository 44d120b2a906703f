"""DuckDB statements that state what each query returns, as an independent
check of the Spark plans.

Each ``<name>.sql`` file is one SELECT over the raw feeds, registered as
views under their feed names (``sale_feed``, ``product_feed``, ...). A file
may start with ``-- uses: a, b`` to reuse other files as common table
expressions; :func:`statement` resolves those into one standalone query.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _dependencies(name: str, seen: list[str], swap: dict[str, str]) -> None:
    for dep in _uses(_raw(name)):
        if dep in swap:
            # The replacement keeps the swapped name, with its own inputs.
            for inner in _uses(_raw(swap[dep])):
                if inner not in seen:
                    _dependencies(inner, seen, {})
                    seen.append(inner)
        if dep not in seen:
            if dep not in swap:
                _dependencies(dep, seen, swap)
            seen.append(dep)


def _body(name: str, swap: dict[str, str]) -> str:
    return _raw(swap.get(name, name)).strip().rstrip(";")


def statement(name: str, swap: dict[str, str] | None = None) -> str:
    """The standalone DuckDB query for ``name``. ``swap`` replaces the body
    of a shared statement by another one under the same name, for example
    latest sales over more than one source."""
    return _statement(name, tuple(sorted((swap or {}).items())))


@cache
def _statement(name: str, swap_items: tuple) -> str:
    swap = dict(swap_items)
    order: list[str] = []
    _dependencies(name, order, swap)
    body = _raw(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep, swap)}\n)" for dep in order)
    lines = [line for line in body.splitlines() if not line.startswith("-- uses:")]
    body = "\n".join(lines).strip()
    if body[:5].upper() == "WITH ":
        # The query has common table expressions of its own: extend the list.
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
