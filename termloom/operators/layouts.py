"""Formatters and parsers for the text layouts of counts and indexes.

================  ================================  ===================================
Kind              Without ids                       Numbered
================  ================================  ===================================
counts            ``dog<TAB>2``
document index    ``dog<TAB>a.txt b.txt``           ``dog<TAB>a.txt b.txt 4``
frequency index   ``dog<TAB>a.txt #1, b.txt #3``    ``dog<TAB>a.txt #1, b.txt #3, 4``
================  ================================  ===================================

The parsers also accept the extra spaces and trailing commas found in legacy files. They never raise on a
malformed line: it gets an error code in ``problem`` and null values. Input columns are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from termloom.functions.numbers import array_sum
from termloom.operators.joins import attach
from termloom.operators.segments import find_multi_segment_keys, concat_segments

# Separators used in the layouts above.
FIELD_SEPARATOR = "\t"
DOC_SEPARATOR = " "
POSTING_SEPARATOR = ", "
COUNT_SEPARATOR = " #"

# Longer numbers in a file of unknown origin are treated as corrupt, e.g. two concatenated counts.
MAX_PLAUSIBLE_DIGITS = 12

_TRIMMED_ITEM_PATTERN = "([^ ,](?:[^,]*[^ ,])?)"
# Matches an item that may contain commas. It ends at the first comma after a token of only digits and "#".
_ITEM_WITH_COMMAS_PATTERN = r"(?s)\G[ ,]*+((?:.*? )??[0-9#]++(?= *+,)|.*[^ ])"

# Match document names that each layout's parser would split or trim.
INDEX_UNSAFE_NAME_PATTERN = r"\s"
FREQUENCY_INDEX_UNSAFE_NAME_PATTERN = r"[\t\r\n]|\A[ ,]|(?:\A| )[0-9#]+ *,"


def format_docs(docs: Column | str) -> Column:
    """Format an array of document names as ``a.txt b.txt``."""
    return array_join(docs, DOC_SEPARATOR)


def format_postings(postings: Column | str) -> Column:
    """Format an array of postings as ``a.txt #1, b.txt #3``."""
    items = transform(
        postings,
        lambda item: concat(
            item["doc"], lit(COUNT_SEPARATOR), item["tf"].cast("string")
        ),
    )
    return array_join(items, POSTING_SEPARATOR)


def format_index(index: DataFrame) -> DataFrame:
    """Format a document index as the two fields of each output line, ``word`` and ``postings``.

    A segmented index yields one row per ``segment``, with the word id appended only to the last.
    """
    return _fields(index, format_docs("docs"), DOC_SEPARATOR)


def format_frequency_index(index: DataFrame) -> DataFrame:
    """Format a frequency index; see :func:`format_index`."""
    return _fields(index, format_postings("postings"), POSTING_SEPARATOR)


def _fields(index: DataFrame, postings_text: Column, separator: str) -> DataFrame:
    if "word_id" in index.columns:
        word_id = col("word_id")
        if (multi_segment_words := find_multi_segment_keys(index, "word")) is not None:
            index = attach(index, multi_segment_words, "word", "left")
            word_id = when(col("segment") == coalesce("last_segment", lit(0)), word_id)
        postings_text = concat_ws(separator, postings_text, word_id)
    return index.select(
        *(name for name in ("word", "segment") if name in index.columns),
        postings_text.alias("postings"),
    )


def build_index_report(index: DataFrame) -> DataFrame:
    """Build a readable report of a numbered document index: ``word_id, word, n_docs, docs``, one row per word."""
    segments = index.withColumns(
        {"n_docs": size("docs").cast("long"), "docs": format_docs("docs")}
    )
    return concat_segments(segments, "word", "docs", DOC_SEPARATOR, ["n_docs"]).select(
        "word_id", "word", "n_docs", "docs"
    )


def build_frequency_index_report(index: DataFrame) -> DataFrame:
    """Build a readable report of a numbered frequency index: ``word_id, word, n_docs, freq, postings``."""
    sums = {"n_docs": size("postings").cast("long"), "freq": array_sum("postings.tf")}
    segments = index.withColumns({**sums, "postings": format_postings("postings")})
    merged = concat_segments(
        segments, "word", "postings", POSTING_SEPARATOR, list(sums)
    )
    return merged.select("word_id", "word", *sums, "postings")


def parse_counts(lines: DataFrame, max_digits: int = MAX_PLAUSIBLE_DIGITS) -> DataFrame:
    """Parse the ``line`` column, adding ``word``, ``freq`` and ``problem``.

    ``problem`` is the first applicable error code of ``blank``, ``tabs``, ``no_word`` and ``bad_count``.
    """
    count = col("_value")
    error = _line_error().when(~_is_number(count, max_digits), "bad_count")
    return _select_parsed_columns(
        _split_on_tab(lines), lines.columns, error, freq=count.cast("long")
    )


def parse_index(lines: DataFrame, max_digits: int = MAX_PLAUSIBLE_DIGITS) -> DataFrame:
    """Parse rows with ``line`` and ``numbered`` columns, adding ``word``, ``docs``, ``word_id`` and ``problem``.

    ``problem`` is the first applicable error code of ``blank``, ``tabs``, ``no_word``, ``no_postings`` and ``bad_id``.
    """
    items = array_remove(split("_value", DOC_SEPARATOR), "")
    split_df = _extract_word_id(_split_on_tab(lines).withColumn("_items", items))
    word_id = col("_id").cast("long")
    return _select_parsed_columns(
        split_df,
        lines.columns,
        _index_line_error(max_digits),
        docs=col("_entries"),
        word_id=word_id,
    )


def parse_frequency_index(
    lines: DataFrame,
    max_digits: int = MAX_PLAUSIBLE_DIGITS,
    commas_in_names: bool = False,
) -> DataFrame:
    """Parse like :func:`parse_index`, with ``postings`` instead of ``docs`` and an extra error code, ``bad_posting``.

    Postings are not merged, so a document may appear twice with partial counts. By default every comma ends a
    posting, so missing counts are detected. With ``commas_in_names``, only a comma after a number ends a posting.
    """

    def parse_posting(entry: Column) -> Column:
        digits = substring_index(entry, COUNT_SEPARATOR, -1)
        doc = entry.substr(
            lit(1), length(entry) - length(digits) - len(COUNT_SEPARATOR)
        )
        return struct(doc.alias("doc"), digits.cast("long").alias("tf"))

    items = regexp_extract_all(
        "_value",
        lit(_ITEM_WITH_COMMAS_PATTERN if commas_in_names else _TRIMMED_ITEM_PATTERN),
        1,
    )
    split_df = _extract_word_id(_split_on_tab(lines).withColumn("_items", items))
    has_valid_counts = forall(
        "_entries",
        lambda entry: entry.rlike(rf"{COUNT_SEPARATOR}[0-9]{{1,{max_digits}}}\z"),
    )
    error = _index_line_error(max_digits).when(~has_valid_counts, "bad_posting")
    word_id = col("_id").cast("long")
    return _select_parsed_columns(
        split_df,
        lines.columns,
        error,
        postings=transform("_entries", parse_posting),
        word_id=word_id,
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed without errors."""
    return parsed.filter(col("problem").isNull()).drop("line", "problem")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, keeping the columns that identify their source."""
    return parsed.filter(col("problem").isNotNull()).drop(
        "word", "freq", "docs", "postings", "word_id"
    )


def _is_number(value: Column, max_digits: int) -> Column:
    return value.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def _split_on_tab(lines: DataFrame) -> DataFrame:
    split_df = lines.withColumn("_fields", split("line", FIELD_SEPARATOR))
    return split_df.withColumns(
        {"_word": get("_fields", 0), "_value": get("_fields", 1)}
    )


def _extract_word_id(split_df: DataFrame) -> DataFrame:
    n_entries = greatest(size("_items") - col("numbered").cast("int"), lit(0))
    return split_df.withColumns(
        {"_entries": F.slice("_items", 1, n_entries), "_id": get("_items", n_entries)}
    )


def _line_error() -> Column:
    return (
        when(col("line").isNull() | (col("line") == ""), "blank")
        .when(size("_fields") != 2, "tabs")
        .when(col("_word") == "", "no_word")
    )


def _index_line_error(max_digits: int) -> Column:
    return (
        _line_error()
        .when(size("_entries") == 0, "no_postings")
        .when(col("numbered") & ~_is_number(col("_id"), max_digits), "bad_id")
    )


def _select_parsed_columns(
    split_df: DataFrame, input_columns: list[str], error: Column, **values: Column
) -> DataFrame:
    """Select the parsed columns through a generator expression, so downstream filters don't repeat the parsing."""
    is_valid = col("problem").isNull()
    fields = [
        when(is_valid, value).alias(name)
        for name, value in {"word": col("_word"), **values}.items()
    ]
    return split_df.withColumn("problem", error).select(
        *input_columns, inline(array(struct(*fields, "problem")))
    )
