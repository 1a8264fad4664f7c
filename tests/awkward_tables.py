"""Generate a small dataset with as many edge cases as the table schemas allow.

All text, names and malformed lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termloom.sources.tables import SCHEMAS

START = datetime(2025, 1, 20, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_VOCABULARY = [
    "the",
    "of",
    "a",
    "and",
    *map("".join, product("bdk", "aio", "lmr", ["", "ta", "to", "tas"])),
]

_SUBJECTS = ["law", "stars", None]

_EDGE_CASE_NAMES = [
    "Twin.txt",
    "twin.txt",
    "with space.txt",
    "a+b%20c.txt",
    "100%.txt",
    "x, y #2.txt",
    "k=v (1).txt~",
    "naïve \U0001f33f.txt",
    "\uff5e.txt",
    "_hidden.txt",
    "_k=v.txt",
    ".swap.txt",
]

_EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "\t\x0b\x0c",
    "-----",
    "\ufeffbal dim",
    "  indented bal, kor. ",
    "[Enter snake_case] ^ `x` \\",
    "don't abc123 42 \u0663 café cafe\u0301 x²",
    "\u212aal KAL Kal",
    "\U0001d400bal bal\U0001d400 \U0001f33fdim",
    "z" * 70
    + " "
    + "z" * 70
    + " "
    + "z" * 69
    + "y "
    + "z" * 64
    + " "
    + "z" * 64
    + " "
    + "z" * 65
    + " "
    + "z" * 63,
]

_SEARCHES = [
    (None, None),
    ("", "bal"),
    ("1874 ...", None),
    ("the", None),
    ("the the", None),
    ("BAL", None),
    ("bal", None),
    ("bal", "balta"),
    ("bal", "bal"),
    ("bal balta", "the"),
    ('"bal, the balta"', None),
    ("bal bal balto", ""),
    ("and bal balta balto", "kortas"),
    ("dim kor", None),
    ("blata q xy baltaxx unheardof", None),
]

_WILDCARD_SEARCHES = [
    *_SEARCHES,
    ("*", "d*"),
    ("**", None),
    ("b*l B*L ba*", "*tas"),
    ("*a*a* *to", None),
    ("bal*al", None),
    ("th* the ko", "a"),
    ("k?r b_l é* 4* d%m", None),
    ("z*z*z*z*z*z*z*z*z*z*z*z*y", None),
    (" ".join(f"{'z' * length}*" for length in range(1, 68)), None),
]


def write_table(folder: Path, name: str, records: list[tuple]) -> None:
    """Write the named table as Parquet from tuples in schema column order."""
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name])
        for column, type_name in map(str.split, SCHEMAS[name].split(","))
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    pq.write_table(arrow_table, folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    docs = [f"doc{i}.txt" for i in range(140)] + _EDGE_CASE_NAMES
    tables = {
        "corpus_lines": _generate_lines(rng, docs),
        "corpus_files": [
            (doc, "main", rng.choice([0, 90, 2**40]), START)
            for doc in [*docs[5:], "lost", "void"]
        ],
        "documents": [
            (1, None),
            (2, ""),
            (3, "of " * 4001),
            (10, "Bal\r\ndim\rbal\n"),
            (20, "Bal\r\ndim\rbal\n"),
        ],
        "doc_revisions": _generate_revisions(rng),
        "doc_subjects": [
            (doc, rng.choice(_SUBJECTS), rng.random() < 0.3) for doc in [*docs, "lost"]
        ],
        "saved_count_lines": _generate_saved_records(
            rng, _make_count_line, with_flag=False
        ),
        "saved_index_lines": _generate_saved_records(rng, _make_index_line),
        "saved_frequency_lines": _generate_saved_records(rng, _make_frequency_line),
        "saved_searches": [(2**33 + i, *search) for i, search in enumerate(_SEARCHES)],
        "wildcard_searches": [
            (i, *search) for i, search in enumerate(_WILDCARD_SEARCHES)
        ],
        "stop_list": list(
            enumerate(
                ["the", "the", "a", None, "", "Of", " and", "café", "unheard", "kim"]
            )
        ),
        "skip_list": list(
            enumerate(["of", "of", None, "", "THE", "[a-z]+", "bal dim", "Kal"])
        ),
    }
    for name, records in tables.items():
        write_table(folder, name, records)


def _generate_sentence(chance: random.Random, n_words: int) -> str:
    words = chance.choices(
        _VOCABULARY, [1 / rank for rank in range(1, len(_VOCABULARY) + 1)], k=n_words
    )
    return " ".join(
        chance.choice([word] * 9 + [word.title(), f"{word},"]) for word in words
    )


def _generate_lines(chance: random.Random, docs: list[str]) -> list[tuple]:
    texts = {
        ("main", doc): [
            _generate_sentence(chance, chance.randint(1, 9)) for _ in range(3)
        ]
        + ["and"]
        for doc in docs
    }
    for i, doc in enumerate(docs[:12]):
        texts["main", doc].append(f"link{'x' * i} " * 3 + f"link{'x' * (i + 1)} " * 3)
    for doc in _EDGE_CASE_NAMES:
        texts["odd [1] a=b", doc] = chance.sample(_EDGE_CASE_LINES, 6)
    for i in range(9):
        texts["copies", f"copy{i}.txt"] = ["\ufeffsame old notice", "kor dim"]
    texts["copies", "wordless.txt"] = texts["no words", "wordless.txt"] = [
        "12 34",
        None,
    ]
    texts["_shy", "*?\\{a,b}.txt"] = texts[".shy", " padded "] = ["kor and dim"]
    texts["other", docs[0]] = ["the of " * 4001] + [
        _generate_sentence(chance, 12) for _ in range(250)
    ]

    lines = []
    for (folder, doc), file_texts in texts.items():
        offset = 0
        for text in file_texts:
            written_at = START + timedelta(hours=6 * chance.randrange(90))
            arrived_at = written_at + timedelta(
                hours=chance.choice([-1, 0, 0, 0, 24, 25, 24 * 30])
            )
            n_copies = chance.choice([1] * 20 + [2, 5])
            lines += [
                (
                    doc,
                    folder,
                    offset,
                    text,
                    None if chance.random() < 0.05 else written_at,
                    arrived_at,
                )
            ] * n_copies
            offset += len((text or "").encode()) + chance.choice([1] * 9 + [2**33])
    chance.shuffle(lines)
    return lines


def _generate_revisions(chance: random.Random) -> list[tuple]:
    bodies = [
        None,
        "",
        "\n",
        "bal\r\n\r\ndim\rdim\n",
        "\ufeff café bal \n\r",
        "bal kor",
        "bal bal kor",
        "bal",
    ]
    revisions = [
        (1, "flood.txt", False, "dim " * 4001, START, START),
        (2, "doc0.txt", True, "bal", START, START),
    ]
    for i in range(60):
        doc = chance.choice(
            ["doc1.txt"] * 5
            + ["doc2.txt", "doc3.txt", "Twin.txt", "new.txt", "_hidden.txt"]
        )
        changed_at = START + timedelta(days=chance.randrange(12))
        arrived_at = changed_at + timedelta(days=chance.randrange(9))
        revision = (
            2**34 + i,
            doc,
            chance.random() < 0.2,
            chance.choice(bodies),
            changed_at,
            arrived_at,
        )
        revisions += [revision] * chance.choice([1, 1, 1, 2])
    return revisions


def _generate_saved_records(
    chance: random.Random, make_line, with_flag: bool = True
) -> list[tuple]:
    records = []
    for run_id, is_numbered, corruption_rate in [
        (7, True, 0.0),
        (8, False, 0.3),
        (2**33, True, 0.3),
        (9, True, 1.0),
    ]:
        words = sorted(
            chance.sample([*_VOCABULARY[:40], "Bal", "Éa", " bal", '"q'], 30)
        )
        for line_no, word in enumerate(words, 1):
            line = make_line(
                chance, word, line_no if is_numbered else None, corruption_rate
            )
            if chance.random() < corruption_rate:
                minor_corruptions = (
                    []
                    if corruption_rate == 1
                    else [line[:-2], f"{line} ", line.replace(word, words[0])]
                )
                line = chance.choice(
                    [
                        None,
                        "",
                        word,
                        f"{word}\t",
                        line[len(word) :],
                        line * 2,
                        *minor_corruptions,
                    ]
                )
            records.append(
                (run_id, line_no * 2**20, is_numbered, line)
                if with_flag
                else (run_id, line_no, line)
            )
    return records


def _make_count_line(
    chance: random.Random, word: str, word_id: int | None, damage: float
) -> str:
    counts = ["3", "007", "4000", "4001", "999999999999"] + (
        ["1" * 13, "-5", "1,000", "\u0663"] if damage else []
    )
    return f"{word}\t{chance.choice(counts)}"


def _sample_doc_names(chance: random.Random, damage: float) -> list[str]:
    names = ["doc1.txt", "old.txt", "OLD.txt", "Öl.txt", "77"]
    names_with_delimiters = ["two words.txt", "no #5 .txt", "x, y.txt"]
    return (
        chance.choices([*names, *names_with_delimiters], k=3)
        if damage
        else chance.sample(names, 2)
    )


def _make_index_line(
    chance: random.Random, word: str, word_id: int | None, damage: float
) -> str:
    separator = chance.choice([" ", "  "])
    return (
        f"{word}\t{separator[1:]}{separator.join(_sample_doc_names(chance, damage))}"
        + (f" {word_id}" if word_id else "")
    )


def _make_frequency_line(
    chance: random.Random, word: str, word_id: int | None, damage: float
) -> str:
    postings = "".join(
        f"{name} #{chance.choice([0, 1, 2, 999999999999])}, "
        for name in _sample_doc_names(chance, damage)
    )
    return f"{word}\t{postings}" + (f" {word_id}" if word_id else "")
