"""Helpers and small inputs for the training-data tests. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termloom.llm.vocabulary import read_tokenizer, tokenizer_path
from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "same words again",
    "same words again",
    "Naïve café 中文 \U0001f33f\x00 it's  <|endoftext|> 12,5 %\n\n",
    "a" * 5000,
    " ".join(f"w{i % 7919}" for i in range(40_000)),
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "place",
    "one",
    "offset",
    "found",
    "row_id",
    "host",
    "vote",
    "group",
    "_partition",
    "a.b",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert set(
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    ) == {"mine"}


def prose(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu ra se ti"
) -> str:
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return (
        " ".join(
            word + rng.choice([""] * 8 + [",", "."]) for word in words
        ).capitalize()
        + "."
    )


@cache
def library_tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(path))


def library_ids(text: str | None, path: str | None = None) -> list[int]:
    return library_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def generate_tokenizer_edge_cases(n_texts: int) -> list[str]:
    """Generate random strings from fragments that exercise a byte-level tokenizer's boundary cases."""
    fragments = [
        *" " * 6,
        *"\n\t\r\x0b\x1c\x85  　''.,!<>|=-_0²٣Ⅷaeésßд中́\U0001f33f\x00",
        *"s t re ve m ll d r l the ing tion The 2024 <|endoftext|> <|end oftext|> ======== aaaaaaa ÃÂÃÂ".split(),
    ]
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(n_texts)
    ]


def tokenize_with_both_libraries(
    texts: list[str | None],
) -> Iterable[list[list[tuple[int, bytes]]]]:
    """Yield each text's ``(id, bytes)`` tokens from both libraries, or empty lists unless both round-trip it."""
    byte_tokenizer = Tokenizer.from_str(read_tokenizer())
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    spare_code_points = count(256)
    char_to_byte = {
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(spare_code_points)
        ): byte
        for byte in range(256)
    }

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    for text in texts:
        encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_tokens = [
            (token_id, bytes(map(char_to_byte.get, token)))
            for token_id, token in zip(encoded.ids, encoded.tokens)
        ]
        b_tokens = [
            (token_id, piece_to_bytes(sp_tokenizer.id_to_piece(token_id)))
            for token_id in sp_tokenizer.encode(text or "")
        ]
        is_lossless = all(
            b"".join(token_bytes for _, token_bytes in tokens) == f" {text}".encode()
            for tokens in (a_tokens, b_tokens)
        )
        yield [a_tokens, b_tokens] if is_lossless else [[], []]


def align_tokens_by_bytes(texts: list[str | None]) -> list[tuple]:
    """Align both tokenizations byte by byte into ``n_a, n_b, n_groups, n_links, groups, links, n_best, count_sum``."""
    alignments = []
    pair_counts = Counter()
    max_counts = Counter()
    for a_tokens, b_tokens in tokenize_with_both_libraries(texts):
        links = sorted(
            set(
                zip(
                    *(
                        [
                            i
                            for i, (_, token_bytes) in enumerate(tokens)
                            for _ in token_bytes
                        ]
                        for tokens in (a_tokens, b_tokens)
                    )
                )
            )
        )
        groups = []
        for prev_link, (left, right) in zip([(-1, -1), *links], links):
            if left != prev_link[0] and right != prev_link[1]:
                groups.append(({}, {}))
            groups[-1][0][left], groups[-1][1][right] = str(a_tokens[left][0]), str(
                b_tokens[right][0]
            )
        serialized_groups = ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        pairs = [(a_tokens[left][0], b_tokens[right][0]) for left, right in links]
        alignments.append(
            (
                (
                    len(a_tokens),
                    len(b_tokens),
                    len(groups),
                    len(links),
                    serialized_groups,
                    links,
                ),
                pairs,
            )
        )
        pair_counts.update(pairs)
    for (_, b_id), n_links in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], n_links)
    return [
        (
            *row,
            sum(pair_counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(pair_counts[pair] for pair in pairs),
        )
        for row, pairs in alignments
    ]
