"""Check that the documented list of named queries matches the code."""

import inspect
import re
from pathlib import Path

from flagfall.catalog import QUERIES


def test_every_query_is_listed_with_its_summary():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = re.findall(
        r"^\| `(\w+)` \| (.*?) \|", text.partition("\n## ")[2], re.MULTILINE
    )
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    assert dict(documented) == summaries
