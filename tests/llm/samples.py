"""Small test corpora. All words, toxic terms and PII in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe, to_records

SYLLABLES = ("ta", "ko", "mi", "ren", "sol", "vu", "é", "ba", "din", "or", "pe", "lu")
TOXIC_STEMS = ("grux", "snarg", "blort")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "12 345 !!! ???",
    "  two  spaces   and a tail  ",
    "it's we'll THEY'RE\x00\x1c\x85\xa0 null",
    "naïve ÉCOLE Straße İstanbul ǅ",
    "日本語のテキスト 한국어 𝔘𝔫𝔦 👩‍👩‍👧 ࢏\U00032400",
    "before<|endoftext|> <s>after</s> <0x41>",
    " " * 47 + "x" + "=" * 70,
    "a" * 3001,
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "words",
        "chunks",
        "cut",
        "guess",
        "ids",
        "leader",
        "marks",
        "matched",
        "n_words",
        "set_id",
    ),
    *("_other_2", "a.b", "with space"),
)


def words(rng: Random, count: int, syllables: Iterable[str] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: Random, n_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    return " ".join(words(rng, n_words, syllables))


def replace_random_words(rng: Random, text: str, n_replacements: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_replacements):
        tokens[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_toxicity_examples(count: int, seed: int) -> tuple[list[str], list[bool]]:
    """Generate texts and labels, inserting one to three inflected toxic terms into every fourth text."""
    rng, texts = Random(seed), []
    labels = [n % 4 == 0 for n in range(count)]
    for is_toxic in labels:
        tokens = words(rng, rng.randint(10, 300))
        for _ in range(is_toxic * rng.randint(1, 3)):
            tokens.insert(
                rng.randrange(len(tokens)),
                rng.choice(TOXIC_STEMS) + rng.choice(SYLLABLES),
            )
        texts.append(" ".join(tokens))
    return texts, labels


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with a duplicate row (ID 1), a reused ID, null IDs, a large text and conflicting columns."""
    rng = Random(0)
    duplicate_text, large_text = (
        "\n".join(random_text(rng, 20) for _ in range(n_lines))
        for n_lines in (8, 9_000)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, "one text"),
        (2, "another"),
        (None, "no ID"),
        (None, None),
    ]
    rows += [(-(2**63), large_text), *enumerate(EDGE_CASE_TEXTS, start=10)]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    full_rows = [
        (doc_id, text, *[doc_id and str(doc_id)] * len(CONFLICTING_COLUMNS))
        for doc_id, text in rows
    ]
    return make_dataframe(
        spark, f"doc_id bigint, text string, {extra_schema}", full_rows
    )


def records_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(to_records(df), key=lambda row: row["doc_id"])


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )
