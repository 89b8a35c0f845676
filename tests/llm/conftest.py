import os
from pathlib import Path

import pytest

# Python workers import the library, too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))

DOCS = "doc_id long, text string, source string, size string, cut string, _row string"


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Writes (doc_id, text, source) rows as a Parquet table with extra columns named like the operators' own."""

    def write(rows):
        path = str(tmp_path_factory.mktemp("documents") / "t.parquet")
        full = [(*row, "a", "b", "c") for row in rows]
        spark.createDataFrame(full, DOCS).write.parquet(path)
        return spark.read.parquet(path)

    return write
