"""Finding benchmark passages in training documents by spaced seeds, in built-in functions only.

A seed is the hash of the words under the ones of a fixed mask; the words under its zeros may be
anything (Ma, Tromp and Li, "PatternHunter", 2002). Seeds of the documents are joined to seeds of
the benchmark. Each hit aligns an item with a document, and the two are then compared word by
word along that alignment. The masks are checked to leave no qualifying overlap without a hit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from shiftpay.llm.documents import with_doc_key, materialize, with_results
from shiftpay.toolkit.frames import extend, extend_once, summarize
from shiftpay.toolkit.scratch import materialize_with
from shiftpay.toolkit.skew import prefilter_by_keys

_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}\\p{M}]+', 0)"
_PASSAGE_WORDS = 16_384


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    An item shorter than the window must occur whole and unchanged. One with fewer than
    ``min_words`` is no evidence of anything, and is never found.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    min_words: int = 8

    def __post_init__(self) -> None:
        if self.min_words < min(map(len, self.masks)):
            raise ValueError("no mask fits into the shortest items")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {changed}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """For each mask, the positions that it reads."""
        return [[n for n, bit in enumerate(mask) if bit == "1"] for mask in self.masks]


DEFAULT_RULE = OverlapRule()
BROADCAST_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found and ``n_matched_words`` of the best overlap.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits; case and
    punctuation are ignored. A benchmark with up to ``broadcast_bytes`` of distinct text is
    broadcast, so that only hits leave the scan of the documents; a larger one is joined by shuffle.

    Null and empty texts match nothing, on either side, and an empty benchmark leaves every
    document clean. Items with the same words are all named; one with a null ID contaminates
    without being named. Repeated rows, other columns and empty tables follow the package's rules.
    """
    rows = with_doc_key(docs)
    return with_results(
        docs,
        rows.join(_overlaps(rows, benchmark, rule, broadcast_bytes), "doc", "left"),
        contaminated="matched IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        n_matched_words="coalesce(matched, 0L)",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, unchanged."""
    rows = with_doc_key(docs)
    return with_results(
        docs,
        rows.join(_overlaps(rows, benchmark, rule, broadcast_bytes), "doc", "anti"),
    )


def _overlaps(
    rows: DataFrame, benchmark: DataFrame, rule: OverlapRule, broadcast_bytes: int
) -> DataFrame:
    """Each contaminated ``doc``, with its ``item_ids`` and the most words ``matched``."""
    items, n_bytes = _deduplicate_items(benchmark, rule)
    share = broadcast if n_bytes <= broadcast_bytes else lambda side: side.hint("merge")

    item_seeds = _generate_seeds(items, ["item", "item_size"], rule).withColumnRenamed(
        "at", "item_at"
    )
    hits = _generate_seeds(extend(rows, words=_WORDS), ["doc"], rule).join(
        share(item_seeds), "seed"
    )
    alignment = "struct(item, item_size, at - item_at AS shift)"
    candidates = materialize(
        summarize(hits, ["doc"], alignments=f"collect_set({alignment})")
    )

    # Only documents with a hit are shuffled, and each is cut into words once however many items it hits.
    hit_docs = prefilter_by_keys(rows.select("doc", "text"), candidates, ["doc"]).join(
        candidates, "doc"
    )
    passages = extend_once(hit_docs, words=_WORDS).selectExpr(
        "doc",
        """inline(transform(alignments, one -> named_struct(
            'item', one.item,
            'skipped', greatest(-one.shift, 0),
            'passage', slice(words, greatest(one.shift, 0) + 1, one.item_size + least(one.shift, 0)))))""",
    )
    found = summarize(
        _verify_overlaps(passages.join(share(items), "item"), rule),
        ["doc"],
        item_ids="array_sort(array_distinct(flatten(collect_set(item_ids))))",
        matched="max(matched)",
    )
    return materialize(found)


def _deduplicate_items(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, int]:
    """One numbered ``item`` for each sequence of words, and the bytes in all of them."""
    usable = benchmark.selectExpr("item_id", f"{_WORDS} AS words").filter(
        f"size(words) >= {rule.min_words}"
    )
    items = summarize(usable, ["words"], item_ids="collect_set(item_id)")
    items, seen = materialize_with(
        extend(items, item="monotonically_increasing_id()", item_size="size(words)"),
        n_bytes="coalesce(sum(octet_length(array_join(words, ' ')) + 8 * size(item_ids)), 0)",
    )
    return items, seen["n_bytes"]


def _generate_seeds(rows: DataFrame, keys: list[str], rule: OverlapRule) -> DataFrame:
    """The ``seed`` of every mask ``at`` every position of ``words`` where it fits, a stretch at a time."""
    used = sorted({offset for offsets in rule.offsets for offset in offsets})
    stretches = extend(
        rows, first=f"explode(sequence(1, size(words) + 1, {_PASSAGE_WORDS}))"
    )
    shifted = [
        expr(f"slice(words, first + {n}, {_PASSAGE_WORDS}) AS word_{n}") for n in used
    ]
    windows = stretches.select(
        *keys, "first", posexplode(arrays_zip(*shifted)).alias("step", "under")
    )
    seeds = [
        when(
            col(f"under.word_{offsets[-1]}").isNotNull(),
            xxhash64(lit(mask), *(f"under.word_{offset}" for offset in offsets)),
        )
        for mask, offsets in enumerate(rule.offsets)
    ]
    return windows.select(
        *keys, expr("first + step AS at"), explode(array(*seeds)).alias("seed")
    )


def _verify_overlaps(pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """The passages that overlap the item's ``words`` after the ``skipped`` ones, and how many match."""
    same = (
        "filter(sequence(0, size(passage) - 1), n -> passage[n] = words[skipped + n])"
    )
    needed = rule.window - rule.substitutions
    dense = f"size(filter(same, (position, n) -> get(same, n + {needed - 1}) - position < {rule.window})) > 0"
    is_overlap = (
        f"size(same) = item_size OR (size(passage) >= {rule.window} AND {dense})"
    )
    overlaps = extend_once(pairs, same=same).filter(is_overlap)
    return overlaps.selectExpr(
        "doc", "item_ids", "cast(size(same) AS bigint) AS matched"
    )
