"""Reference SQL, one file per query, stating what the query returns.

Each ``<query>.sql`` file is plain SQL over the tables registered as views
under their own names (crashes_data, people_data, feed_pages, datasets). The
test suite runs them on DuckDB and compares the rows with the Spark jobs.
``<query>.exact.sql`` files give the exact values an estimating query must
come close to.
"""

from __future__ import annotations

from importlib import resources


def _load(suffix: str) -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name
        if name.endswith(suffix) and "." not in name[: -len(suffix)]:
            out[name[: -len(suffix)]] = entry.read_text()
    return dict(sorted(out.items()))


def reference_sql() -> dict[str, str]:
    """Every exact reference query of this folder, keyed by query name."""
    return _load(".sql")


def exact_counterparts() -> dict[str, str]:
    """Exact answers for estimating queries, to check their stated error bounds."""
    return _load(".exact.sql")
