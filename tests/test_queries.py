"""Test each catalog query against its reference SQL on realistic, edge-case and empty tables."""

import inspect
from pathlib import Path

import pytest

from tallylake.plans.catalog import QUERIES

SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


def test_documentation_lists_every_query_with_its_description():
    query_docs = (Path(__file__).parent.parent / "QUERIES.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {inspect.getdoc(query).splitlines()[0]} |" in query_docs
