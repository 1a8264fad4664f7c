"""Stored search indexes never return stale results after the corpus changes."""

from datetime import timedelta

import pytest
from termloom.queries import search
from tests.awkward_tables import START, write_table
from tests.support import rows, table

LINES_SCHEMA = "folder string, doc string, byte_offset long, text string"
ORIGINAL_LINES = [
    ("f", "a", 0, "the cat"),
    ("g", "a", 9, "cat dog"),
    ("f", "b", 0, "dog"),
    ("f", "c", 4, "elk dog"),
]


def make_revision(revision_id: int, doc: str, body: str | None) -> tuple:
    return (
        revision_id,
        doc,
        body is None,
        body,
        START + timedelta(hours=revision_id),
        START,
    )


@pytest.mark.parametrize("query", [search.boolean_search, search.search_as_of])
def test_stored_index_is_rebuilt_only_when_inputs_change(spark, tmp_path, query):
    def write_corpus(**texts: str) -> None:
        write_table(
            tmp_path,
            "corpus_lines",
            [(doc, "f", 0, text, START, START) for doc, text in texts.items()],
        )
        write_table(
            tmp_path,
            "doc_revisions",
            [make_revision(i, *item) for i, item in enumerate(texts.items())],
        )

    def search_and_count_snapshots() -> tuple[list[str], int]:
        results = query(spark, str(tmp_path), f"{tmp_path}/index").collect()
        return sorted(row.doc for row in results), len(
            list(tmp_path.glob("index/*/snapshot-*"))
        )

    write_table(tmp_path, "saved_searches", [(1, "cat dog", None)])
    write_table(tmp_path, "stop_list", [(1, "dog")])
    write_corpus(a="cat")
    assert search_and_count_snapshots() == search_and_count_snapshots() == (["a"], 1)
    write_corpus(a="cat", b="cat dog")
    assert search_and_count_snapshots() == (["a", "b"], 2)
    write_table(tmp_path, "stop_list", [])
    assert search_and_count_snapshots() == (["b"], 3)
