import os
from pathlib import Path

import pytest

# Spark's Python workers import the library by this path.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, _ int"


@pytest.fixture
def documents(spark):
    """Build a documents table, with further columns named like the library's own, from (id, text, source) rows."""

    def build(*rows):
        rows = [(i, text, "en", source, len(text or ""), "x", 1, 2) for i, text, source in rows]
        return spark.createDataFrame(rows, SCHEMA)

    return build
