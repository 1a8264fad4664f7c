"""Language-agnostic document statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.tasks import flatten_non_empty, segment_sums, utf8_bytes

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics by name, with one value per text. Ratios with a zero denominator are 0."""
    return (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _max_per_text(rows: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    maxima = np.zeros(n_texts, values.dtype)
    np.maximum.at(maxima, rows, values)
    return maxima


def _repetition_ratios(
    rows: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of codes that repeat an earlier one and the most frequent code's fraction."""
    base = codes.max(initial=0) + 1
    keys, counts = np.unique(rows * base + codes, return_counts=True)
    totals = np.bincount(rows, minlength=n_texts)
    n_distinct = np.bincount(keys // base, minlength=n_texts)
    return _share(totals - n_distinct, totals), _share(
        _max_per_text(keys // base, counts, n_texts), totals
    )


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    data = data.tobytes()
    statistics = {"n_bytes": np.diff(offsets)}
    for name, class_bytes in _BYTE_CLASSES.items():
        flags = np.frombuffer(
            data.translate(bytes(byte in class_bytes for byte in range(256))), np.uint8
        )
        statistics[f"{name}_share"] = _share(
            segment_sums(flags, offsets, np.int32), statistics["n_bytes"]
        )
    return statistics


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, rows = flatten_non_empty(pc.ascii_split_whitespace(texts))
    n_texts = len(texts)
    lengths = pc.binary_length(words).to_numpy()
    codes = _dictionary_encode(words)
    n_words = np.bincount(rows, minlength=n_texts)
    is_bigram = rows[1:] == rows[:-1]
    bigrams = codes[:-1] * len(codes) + codes[1:]
    repeated_word_ratio, top_word_ratio = _repetition_ratios(rows, codes, n_texts)
    repeated_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        rows[1:][is_bigram], bigrams[is_bigram], n_texts
    )
    return {
        "n_words": n_words,
        "mean_word_bytes": _share(np.bincount(rows, lengths, n_texts), n_words),
        "longest_word_bytes": _max_per_text(rows, lengths, n_texts),
        "short_word_share": _share(np.bincount(rows, lengths <= 3, n_texts), n_words),
        "long_word_share": _share(np.bincount(rows, lengths >= 15, n_texts), n_words),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_pair_share": repeated_bigram_ratio,
        "top_pair_share": top_bigram_ratio,
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, rows = flatten_non_empty(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    n_texts = len(texts)
    n_lines = np.bincount(rows, minlength=n_texts)

    def mean_per_text(values: pa.Array) -> np.ndarray:
        return _share(
            np.bincount(rows, values.to_numpy(zero_copy_only=False), n_texts), n_lines
        )

    return {
        "n_lines": n_lines,
        "mean_line_bytes": mean_per_text(pc.binary_length(lines)),
        "repeated_line_share": _repetition_ratios(
            rows, _dictionary_encode(lines), n_texts
        )[0],
        "finished_line_share": mean_per_text(
            pc.match_substring_regex(lines, '[.!?。"]$')
        ),
        "trailing_off_line_share": mean_per_text(
            pc.match_substring_regex(lines, r"(\.\.\.|…)$")
        ),
        "bullet_line_share": mean_per_text(pc.match_substring_regex(lines, "^[-*•]")),
    }
