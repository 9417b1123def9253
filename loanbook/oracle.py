"""Reference SQL for the queries whose result SQL can state exactly.

Each statement is a top-level ``<QUERY>_SQL`` constant beside its query's
code and runs in DuckDB over the raw tables registered as views under their
own names.
"""

from __future__ import annotations

from loanbook.plans import arrivals, features, feeds, outlook, portfolio, risk, upkeep, validation
from loanbook.streaming import episodes, payments

MODULES = (validation, features, arrivals, risk, upkeep, feeds, outlook, portfolio, payments, episodes)


def reference_sql() -> dict[str, str]:
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
