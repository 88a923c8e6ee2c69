"""Small test corpora. All texts, names and chat turns are synthetic."""

import random
import re
from collections import Counter

DOCUMENT = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "rank",
    "winner",
    "copies",
    "size",
    "bits",
    "precedence",
    "id_rank",
    "stretch",
    "taken",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, blank and very long texts, ties, and a duplicate row and ID."""
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\v\f", "en", None),
        (4, "one", None, "a"),
        (5, "Größe naïve 字字 😀 <|endoftext|> it's\x1cfine", "de", "b"),
        (6, make_random_text(6, 40), "en", "b"),
        (6, make_random_text(6, 40), "en", "b"),
        (7, make_random_text(7, 30), "en", "c"),
        (7, make_random_text(8, 20), "fr", "a"),
        (-8, "  " + make_random_text(6, 40).replace(" ", "\n") + "\t", "en", "c"),
        (9, make_random_text(9, 30_000), "en", "a"),
        (10, "again " * 500, "en", "b"),
        (2**62, "again " * 20 + make_random_text(7, 30), "en", "c"),
        (None, make_random_text(10, 20), "en", "a"),
    ]


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def get_longest_per_id(rows: list[tuple]) -> dict[int, tuple]:
    return {
        row[0]: row
        for row in sorted(drop_null_ids(rows), key=lambda row: len(row[1] or ""))
    }


def round_usage_counts(usage: list) -> Counter:
    """Return how many times each document is sampled in a data mix, rounded to the nearest integer."""
    return Counter(
        {
            row.doc_id: (2 * row.taken + row.size) // (2 * row.size)
            for row in usage
            if row.taken
        }
    )


def to_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=repr,
    )
