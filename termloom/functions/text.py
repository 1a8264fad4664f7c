r"""Patterns and column expressions for splitting text into lines, fragments and words.

The patterns avoid ``\b``, whose meaning differs between Java versions, and run in linear time on
any input, regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    when,
)

# Word characters: letters, decimal digits, combining marks and the underscore.
_WORD_CHARS = r"\p{L}\p{Nd}\p{Mn}_"
# Java lookbehind steps by whole code points only if the pattern itself contains one above U+FFFF.
_SUPPLEMENTARY_LETTER = "\N{DESERET CAPITAL LETTER LONG I}"

WORD_CHARS_PATTERN = rf"[{_WORD_CHARS}]++"
# Fast path: a word separated from the previous one by a single space skips the Unicode class check.
WORD_PATTERN = rf"(?:\G|(?<![{_WORD_CHARS}{_SUPPLEMENTARY_LETTER}]))([A-Za-z]+)(?: |(?![{_WORD_CHARS}]))"
INDENT_PATTERN = rf"\A\s++(?=[{_WORD_CHARS}])"
FRAGMENT_PATTERN = rf"(?:{INDENT_PATTERN})?({WORD_CHARS_PATTERN}|[^{_WORD_CHARS}]++\z|[^{_WORD_CHARS}]*[^{_WORD_CHARS}\s])\s*+"
COUNTED_FRAGMENT_PATTERN = rf"{WORD_CHARS_PATTERN}|\s(?=[{_WORD_CHARS}])|[^{_WORD_CHARS}\s](?:[^{_WORD_CHARS}]*[^{_WORD_CHARS}\s])?"
LINE_PATTERN = r"(?:\A|(?!\z))([^\r\n]*+)(?:\r\n?|\n)?"

# Letters and marks of scripts written without spaces between words, plus the Japanese long-vowel mark.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30FC\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
UNSPACED_RUN_PATTERN = rf"[[^\x00-\u0DFF]&&[{_UNSPACED_SCRIPTS}]&&[\p{{L}}\p{{M}}]]++"

# The fragments that each tokenizer mode accepts as words. A-z also matches [ \ ] ^ _ and `.
WORD_FILTER_PATTERNS = {"ascii": r"\A[A-Za-z]++\z", "legacy": r"\A[A-z]++\z"}


def words(text: Column) -> Column:
    """Extract the runs of word characters that contain only ASCII letters, in text order.

    ``don't`` yields ``don`` and ``t``; ``abc123`` and ``café`` yield nothing.
    """
    return regexp_extract_all(text, lit(WORD_PATTERN), 1)


def extract_lowercase_words(text: Column | str) -> Column:
    """Lowercase the text and extract its words."""
    return words(lower(text))


def extract_wildcard_terms(text: Column | str) -> Column:
    """Extract terms like :func:`extract_lowercase_words`, treating the ``*`` wildcard as a letter."""
    candidate_terms = regexp_extract_all(lower(text), lit(rf"[{_WORD_CHARS}*]++"), 0)
    return F.filter(candidate_terms, lambda term: term.rlike(r"\A[a-z*]++\z"))


def runs(text: Column) -> Column:
    """Extract all maximal runs of word characters, whether or not they are valid words."""
    return regexp_extract_all(text, lit(WORD_CHARS_PATTERN), 0)


def extract_unspaced_runs(text: Column) -> Column:
    """Extract maximal runs of letters in scripts written without spaces. A run may contain many words."""
    return regexp_extract_all(text, lit(UNSPACED_RUN_PATTERN), 0)


def fragments(line: Column) -> Column:
    """Split a line at word boundaries into non-empty fragments, dropping the whitespace at each boundary."""
    return regexp_extract_all(line, lit(FRAGMENT_PATTERN), 1)


def is_word(fragment: Column, mode: str = "ascii") -> Column:
    """Check whether a fragment is a word in the given tokenizer ``mode``."""
    if mode not in WORD_FILTER_PATTERNS:
        raise ValueError(
            f"mode must be one of {sorted(WORD_FILTER_PATTERNS)}, not {mode!r}"
        )
    return fragment.rlike(WORD_FILTER_PATTERNS[mode])


def fragment_count(line: Column) -> Column:
    """Count the fragments in a line, including the empty fragment produced by whitespace before a word.

    Indentation before a word adds one more. The count is at least 1 for any line, and 0 for null.
    """
    n_fragments = regexp_count(line, lit(COUNTED_FRAGMENT_PATTERN)) + line.rlike(
        INDENT_PATTERN
    ).cast("int")
    return when(line.isNull(), 0).otherwise(greatest(n_fragments, lit(1)))


def lines(text: Column) -> Column:
    """Split text into lines on CRLF, CR and LF. A trailing terminator does not add an empty line."""
    has_line_breaks = text.contains("\n") | text.contains("\r")
    return when(
        has_line_breaks, regexp_extract_all(text, lit(LINE_PATTERN), 1)
    ).otherwise(array(text))


def split_lines_keepends(text: Column) -> Column:
    """Split text into lines, keeping the terminators so that the byte lengths sum to that of the text."""
    return regexp_extract_all(text, lit(LINE_PATTERN), 0)
