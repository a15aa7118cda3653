"""Importing JSON documents with parallel lists. All quotes here are made up for the tests."""

import json

import pytest

from scorewell.plans.json_quotes import import_json_quotes, read_json_quotes
from scorewell.sources.catalog import TableStore


def _documents(folder, *documents):
    with open(f"{folder}/quotes.json", "w") as file:
        file.writelines(json.dumps(document) + "\n" for document in documents)
    return str(folder)


def test_lists_become_one_row_per_day(spark, tmp_path, scratch_dir):
    full = {
        "symbol": "AB.C",
        "dates": ["2025-01-02", "2025-01-03", "2025-01-06"],
        "Open": [1.1, None, 0.30000000000000004],
        "High": [2.0, None, None],
        "Low": [1.0, None, None],
        "Close": [1.5, None, None],
        "Adj_Close": [1.4, None, None],
        "Volume": [9007199254740993, None, None],
    }
    sparse = {"symbol": "D", "dates": ["2025-01-02"], "Close": [7]}
    nothing = {"symbol": "E", "dates": [], "Close": []}
    store = TableStore(spark, root=scratch_dir, database="json_a")
    for _ in range(2):
        table = import_json_quotes(store, _documents(tmp_path, full, sparse, nothing, {"symbol": "F"}))
        assert set(map(tuple, table.collect())) == {
            ("2025-01-02", None, None, None, 7.0, None, None, "D"),
            ("2025-01-02", 1.1, 2.0, 1.0, 1.5, 1.4, 9007199254740993, "AB.C"),
            ("2025-01-06", 0.30000000000000004, None, None, None, None, None, "AB.C"),
        }


@pytest.mark.parametrize(
    "document", [{"symbol": "A", "dates": ["2025-01-02"], "Open": [1.0, 2.0]}, {"symbol": "A", "dates": "no list"}]
)
def test_documents_that_do_not_fit_stop_the_import(spark, tmp_path, document):
    with pytest.raises(Exception):
        read_json_quotes(spark, _documents(tmp_path, document)).collect()
