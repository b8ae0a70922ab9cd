"""Tests that the job list in docs/jobs.md stays in sync with the code."""

import re
from pkgutil import resolve_name

import pytest

from farelake.catalog import table_queries
from tests.support import PACKAGE_DIR


@pytest.fixture
def listed_jobs() -> list[tuple[str, str, str]]:
    """Return each documented job's name, lake marker (`*` if it requires a lake) and import path."""
    markdown = (PACKAGE_DIR.parent / "docs" / "jobs.md").read_text()
    return re.findall(r"^\| `(\w+)`(\*?) \|.*\| `([\w.]+)` \|$", markdown, re.MULTILINE)


def test_documented_table_queries_match_catalog(listed_jobs):
    assert sorted(
        name for name, lake_marker, _ in listed_jobs if not lake_marker
    ) == sorted(table_queries())


def test_every_job_points_to_documented_code(listed_jobs):
    for name, _, import_path in listed_jobs:
        assert resolve_name(f"farelake.{import_path}").__doc__, name
