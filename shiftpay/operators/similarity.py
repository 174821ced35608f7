"""An exact join of names within two edits of each other, without comparing all pairs.

Cut a name into six segments: two edits leave at least four of them as they are. So each known
name is filed under every way of leaving two segments out, and each wanted name looks under the
same signatures, allowing for the shifts that insertions and deletions cause. The number of
signatures per name does not depend on its length.

Where many known names share a signature, say a long common beginning, the same is done again
to the text that was left out. The names that are finally compared are therefore few.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame

from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.scratch import materialize, materialize_with
from shiftpay.toolkit.skew import lookup_join, shuffle_partitions

MAX_DISTANCE = 2

_NUM_SEGMENTS = 6
_GAPS = list(combinations(range(_NUM_SEGMENTS), MAX_DISTANCE))
_ORIGINAL_LAYOUTS = [(*gaps, 0, 0) for gaps in _GAPS]
_EDITED_LAYOUTS = [
    (first, second, grown, grown_too)
    for (first, second), grown, grown_too in product(_GAPS, (-1, 0, 1), (-1, 0, 1))
    # Neighbouring gaps are one gap, for which only the total growth matters.
    if second > first + 1 or grown - grown_too in (0, 1)
]


def find_similar_names(
    wanted: DataFrame, known: DataFrame, crowd: int = 64
) -> DataFrame:
    """All pairs of a ``wanted`` and a ``known`` name at a Levenshtein ``distance`` of 2 or less.

    Each frame is one column of distinct names. A signature that more than ``crowd`` known names
    share is refined further; that changes the work, never the result.
    """
    probes, entries = (
        names.toDF("name").selectExpr("name", "name AS rest", "0L AS signature")
        for names in (wanted, known)
    )
    found = []
    while True:
        probes = _generate_signatures(probes, _EDITED_LAYOUTS)
        entries = materialize(_generate_signatures(entries, _ORIGINAL_LAYOUTS))
        sizes = (
            entries.filter(f"length(rest) > {MAX_DISTANCE}")
            .groupBy("signature")
            .count()
        )
        crowded, seen = materialize_with(
            sizes.filter(f"count > {crowd}").select("signature"), signatures="count(*)"
        )
        if not seen["signatures"]:
            return reduce(DataFrame.union, found, _compare(probes, entries)).distinct()
        found.append(
            _compare(probes, lookup_join(entries, crowded, ["signature"], "anti"))
        )
        probes, entries = (
            materialize(lookup_join(side, crowded, ["signature"], "semi").distinct())
            for side in (probes, entries)
        )


def _generate_signatures(
    names: DataFrame, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Fold what each layout keeps of ``rest`` into ``signature``; its gaps are the new ``rest``.

    A layout names two segments to leave out, and by how much an edit made each of them longer.
    """
    rows = ", ".join(f"struct{layout}" for layout in layouts)
    spread = names.repartition(shuffle_partitions(names), "name")
    laid_out = spread.selectExpr(
        "*", f"inline(array({rows})) AS (gap1, gap2, grown1, grown2)"
    )
    sized = extend(laid_out, size="length(rest) - grown1 - grown2").filter("size >= 0")
    cut = extend(
        sized,
        from1=f"int(size * gap1 div {_NUM_SEGMENTS})",
        to1=f"int(size * (gap1 + 1) div {_NUM_SEGMENTS}) + grown1",
        from2=f"int(size * gap2 div {_NUM_SEGMENTS}) + grown1",
        to2=f"int(size * (gap2 + 1) div {_NUM_SEGMENTS}) + grown1 + grown2",
    )
    kept = (
        f"left(rest, from1), {_substring_expr('to1', 'from2')}, substr(rest, to2 + 1)"
    )
    two_gaps = (
        f"concat({_substring_expr('from1', 'to1')}, {_substring_expr('from2', 'to2')})"
    )
    return cut.selectExpr(
        "name",
        f"if(gap2 = gap1 + 1, {_substring_expr('from1', 'to2')}, {two_gaps}) AS rest",
        f"xxhash64(signature, size, gap1, gap2, {kept}) AS signature",
    )


def _substring_expr(start: str, end: str) -> str:
    return f"substr(rest, {start} + 1, {end} - {start})"


def _compare(probes: DataFrame, entries: DataFrame) -> DataFrame:
    # Size estimates miss how signatures multiply the probes; the hint keeps them from a broadcast.
    candidates = lookup_join(
        probes.selectExpr("name AS wanted", "signature").hint("merge"),
        entries.selectExpr("name AS known", "signature"),
        ["signature"],
        "inner",
    )
    distance = f"levenshtein(wanted, known, {MAX_DISTANCE}) AS distance"
    return candidates.selectExpr("wanted", "known", distance).filter("distance >= 0")
