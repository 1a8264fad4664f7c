import random
import unicodedata
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from termloom import doc_sizes, keep_words, split_fragments, tokenize, union_corpora
from termloom.functions import text
from termloom.operators.tokens import split_lines_with_offsets, split_lines
from tests.support import rows, sorted_rows, table

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Each case is (input line, words in ascii mode, words in legacy mode, fragment count).
CASES = [
    ("cat cat dog", "cat cat dog", "cat cat dog", 5),
    ("1 cat cat dog", "cat cat dog", "cat cat dog", 7),
    ("The THE the", "the the the", "the the the", 5),
    ("don't well-known", "don t well known", "don t well known", 7),
    ("abc123 42 x", "x", "x", 5),
    ("café über tea", "tea", "tea", 5),
    ("café \U0001d400b \U0001f33fok Km", "ok km", "ok km", 7),
    ("snake_case _em_", "", "snake_case _em_", 3),
    ("[Enter Ghost]", "enter ghost", "[ enter ghost ]", 5),
    ("  [Exit] ", "exit", "exit", 3),
    ("a ^ b", "a b", "a ^ b", 4),
    ("cat, dog.", "cat dog", "cat dog", 5),
    ("  cat", "cat", "cat", 3),
    ("", "", "", 1),
    ("   ", "", "", 1),
    ("...", "", "", 1),
    (None, "", "", 0),
]


def is_word_character(character: str) -> bool:
    category = unicodedata.category(character)
    return category[0] == "L" or category in ("Nd", "Mn") or character == "_"


def reference_tokenize(line: str) -> tuple[list[str], list[str], int]:
    """Return a line's words, fragments and fragment count, computed character by character."""
    runs = [
        (is_word, "".join(run)) for is_word, run in groupby(line, is_word_character)
    ]
    words = [
        run for is_word, run in runs if is_word and run.isascii() and run.isalpha()
    ]
    fragments, n_empty = [], 0
    for i, (_, run) in enumerate(runs):
        has_next_run = i < len(runs) - 1
        n_empty += has_next_run and run[-1] in WHITE_SPACE
        run = run.lstrip(WHITE_SPACE) if i > 0 else run
        run = run.rstrip(WHITE_SPACE) if has_next_run else run
        n_empty += i == 0 and not run
        fragments += [run] if run else []
    return words, fragments, max(1, len(fragments) + n_empty)


@pytest.mark.parametrize("line, ascii_words, legacy_words, size", CASES)
def test_tokens_and_doc_sizes_match_expected(
    spark, line, ascii_words, legacy_words, size
):
    corpus = table(spark, "doc string, text string", [("d", line)])
    assert [word for _, word in rows(tokenize(corpus))] == ascii_words.split()
    assert [
        word for _, word in rows(tokenize(corpus, mode="legacy"))
    ] == legacy_words.split()
    assert rows(doc_sizes(corpus)) == [("d", size)]


def test_regex_tokenizer_matches_reference_implementation(spark):
    rng = random.Random(0)
    alphabet = "aaabZ    \t\x0b_9\u0663,[^é\u0301\xa0\ufeff\U0001d400\U0001f33f\xb2"
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)]
    line_col = col("line")
    output_cols = (
        text.words(line_col),
        text.fragments(line_col),
        text.fragment_count(line_col),
    )
    actual_df = table(spark, "line string", zip(lines)).select(*output_cols)
    assert rows(actual_df) == [reference_tokenize(line) for line in lines]


def test_long_character_runs_tokenize_in_linear_time(spark):
    n = 1_000_000
    corpus = table(
        spark,
        "doc string, text string",
        [("d", " " * n + "a" * n + "1 ," + " " * n + "b" + " " * n)],
    )
    assert (
        rows(tokenize(corpus)) == rows(tokenize(corpus, mode="legacy")) == [("d", "b")]
    )
    assert rows(doc_sizes(corpus)) == [("d", 6)]


def test_filtering_fragments_matches_tokenize(spark):
    corpus = table(spark, "text string", [case[:1] for case in CASES])
    assert rows(keep_words(split_fragments(corpus))) == rows(
        tokenize(corpus, case_sensitive=True)
    )


def test_tokenize_rejects_unknown_mode(pets):
    with pytest.raises(ValueError, match="mode"):
        tokenize(pets, mode="unicode")


def test_multiline_document_matches_line_by_line_input(spark):
    document_df = table(spark, "doc string, text string", [("d", "[a]\r\n\r\n b\r]\n")])
    lines_df = table(
        spark,
        "doc string, text string",
        [("d", "[a]"), ("d", ""), ("d", " b"), ("d", "]")],
    )
    assert rows(split_lines(document_df)) == rows(lines_df)
    assert rows(tokenize(document_df, mode="legacy")) == rows(
        tokenize(lines_df, mode="legacy")
    )
    assert rows(doc_sizes(document_df)) == rows(doc_sizes(lines_df))


def test_line_offsets_count_bytes_and_terminators(spark):
    documents = table(
        spark,
        "id long, text string",
        [(1, "é\r\n\rx y\n"), (2, ""), (3, None), (4, "\n")],
    )
    actual = sorted_rows(split_lines_with_offsets(documents, "id"))
    assert actual == [(1, 1, 0, "é"), (1, 2, 4, ""), (1, 3, 5, "x y"), (4, 1, 0, "")]


def test_union_corpora_keeps_duplicates(pets):
    assert sorted_rows(union_corpora(pets, pets.select("text", "doc"))) == sorted(
        rows(pets) * 2
    )
