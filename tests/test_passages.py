import random
from collections import Counter
from contextvars import ContextVar
from itertools import groupby

import pytest

from termloom import read_table, workspace
from termloom.operators.passages import CopiedTextDetector, inflation
from tests.support import count_parquet_rows, rows, run, sorted_rows, table, write_files

LINES_SCHEMA = "folder string, doc string, byte_offset long, text string"


def compute_expected_copied_flags(
    files: dict[tuple[str, str], list[str]], min_words: int
) -> dict[tuple[str, str], list[bool]]:
    """Flag each token covered by an n-gram of at least ``min_words`` words that also occurs in an earlier file."""
    flags, seen_text = {}, ""
    for file_key, words in sorted(files.items()):
        flags[file_key] = [False] * len(words)
        for start in range(len(words)):
            for end in range(start + min_words, len(words) + 1):
                if f" {' '.join(words[start:end])} " in seen_text:
                    flags[file_key][start:end] = [True] * (end - start)
        seen_text += f" {' '.join(words)} |"
    return flags


@pytest.mark.parametrize(
    "min_words, stretch_words, is_large",
    [(5, 7, False), (6, 2, False), (4, 4096, True)],
)
def test_copied_text_matches_brute_force_across_chunk_and_line_boundaries(
    spark, request, min_words, stretch_words, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(min_words)
    boilerplate = rng.choices("uvwxyz", k=17)
    randint = rng.randint
    files = {
        (f"d{doc}", folder): rng.choices("abcd", k=randint(0, 40))
        + boilerplate[randint(0, 17) :] * (doc % 3)
        for doc in range(8)
        for folder in "qp"
    }
    lines = [
        (
            folder,
            doc,
            start * 2**20,
            rng.choice([" ", ", ", " 7 "]).join(words[start : start + 3]).title(),
        )
        for (doc, folder), words in files.items()
        for start in range(0, len(words), 3)
    ]
    detector = CopiedTextDetector(
        table(spark, LINES_SCHEMA, [*lines, *lines[::5], ("p", "d1", 1, None)]),
        min_words,
        stretch_words,
    )

    flags = compute_expected_copied_flags(files, min_words)
    freqs = Counter(word for words in files.values() for word in words)
    copied_freqs = Counter(
        word
        for key in files
        for word, is_copy in zip(files[key], flags[key])
        if is_copy
    )
    original_freqs = freqs - copied_freqs
    expected = [
        (
            word,
            freqs[word],
            copied_freqs[word],
            original_freqs[word],
            freqs[word] > 15 >= original_freqs[word],
        )
        for word in copied_freqs
    ]
    assert sorted_rows(inflation(detector.counts(), threshold=15)) == sorted(expected)
    assert {row[-1] for row in expected} == {False, True}

    spans = (
        (key, list(span))
        for key in files
        for _, span in groupby(enumerate(flags[key], 1), lambda x: x[1])
    )
    passages = [
        (folder, doc, span[0][0], len(span))
        for (doc, folder), span in spans
        if span[0][1]
    ]
    assert sorted_rows(detector.passages()) == sorted(passages)

    original_tfs = Counter(
        (word, key[0])
        for key in files
        for word, is_copy in zip(files[key], flags[key])
        if not is_copy
    )
    assert sorted_rows(detector.own_postings()) == sorted(
        (*posting, tf) for posting, tf in original_tfs.items()
    )


def test_ignores_repetition_within_file_and_short_matches(spark):
    lines = [
        ("z", "a", 0, "one two three " * 4),
        ("y", "b", 0, "one two"),
        ("z", "b", 0, "so one two three so"),
    ]
    assert sorted_rows(
        CopiedTextDetector(table(spark, LINES_SCHEMA, lines), min_words=3).passages()
    ) == [("z", "b", 2, 3)]


def test_copied_text_job_excludes_boilerplate_from_stop_list(spark, tmp_path):
    input_files = {
        "1/in/a": "Free to\nshare. The end",
        "2/in/a": "the cat\nfree to share",
        "2/in/b": "FREE TO SHARE, so the",
    }
    write_files(tmp_path, input_files)
    options = "--stop-list @list --min-words 3 --threshold 2 --index"
    assert run(tmp_path, f"copied-text @1/in @2/in @2/in/b @out {options}") == 0
    assert (tmp_path / "list").read_text() == "the\n"
    passages = sorted_rows(read_table(spark, f"{tmp_path}/out/passages"))
    assert passages == [
        (f"file:{tmp_path}/2/in", "a", 3, 3),
        (f"file:{tmp_path}/2/in", "b", 1, 3),
    ]
    inflation_rows = sorted_rows(read_table(spark, f"{tmp_path}/out/inflation"))
    assert inflation_rows == [(word, 3, 2, 1, True) for word in ("free", "share", "to")]
    assert rows(read_table(spark, f"{tmp_path}/out/totals")) == [(15, 6)]
    expected_postings = ["cat a", "end a", "free a", "share a", "so b", "to a"]
    index = read_table(spark, f"{tmp_path}/out/index").selectExpr(
        "word_id", "word", "inline(postings)"
    )
    assert sorted_rows(index) == [
        (word_id, *posting.split(), 1)
        for word_id, posting in enumerate(expected_postings, 1)
    ]


def test_does_not_materialize_a_row_per_window_of_original_text(
    spark, as_if_large, tmp_path, monkeypatch
):
    rng = random.Random(0)
    tokens_a, tokens_b = (
        ["".join(rng.choices("abcde", k=3)) for _ in range(5000)] for _ in range(2)
    )
    tokens_b[4090:4110] = tokens_a[100:120]
    lines_df = table(
        spark,
        LINES_SCHEMA,
        [("f", "a", 0, " ".join(tokens_a)), ("f", "b", 0, " ".join(tokens_b))],
    )
    monkeypatch.setattr(
        workspace, "_temporary_folder", ContextVar("folder", default=str(tmp_path))
    )
    assert rows(CopiedTextDetector(lines_df).passages()) == [("f", "b", 4091, 20)]
    assert sum(count_parquet_rows(tmp_path)) < (len(tokens_a) + len(tokens_b)) / 4
