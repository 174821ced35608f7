"""Generate candidate PII spans and extract their format and context features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)

from shiftpay.toolkit.frames import extend

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
_DIGIT = "[0-9]"
_AT = r"(?: ?[\[({](?:at|@)[\])}] ?| at | ?@ ?)"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_VALID_OCTETS = f"value RLIKE '^{_OCTET}([^0-9]+{_OCTET}){{3}}$'"


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string. The sum is a multiple of 10 for valid card numbers."""
    terms = f"transform(split(reverse({digits}), ''), (digit, n) -> cast(digit AS int) * (1 + n % 2))"
    return (
        f"aggregate({terms}, 0, (total, term) -> total + if(term > 9, term - 9, term))"
    )


_LUHN = f"if(length(digits) BETWEEN 13 AND 19, {luhn_sum('digits')} % 10 = 0, false)"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    ``clue`` is a prefilter regex that every match must contain. Setting ``rule`` makes this a base
    generator: matches that pass the rule are always accepted and the rest are dropped. Without a
    rule, matches are scored by the model.
    """

    kind: str
    clue: str
    pattern: str
    rule: str | None = None


# Possessive quantifiers and anchored starts prevent quadratic backtracking and stack overflows.
# Neither changes what a base pattern matches.
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _VALID_OCTETS
    ),
    CandidateGenerator(
        "card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", f"length(digits) >= 16 AND {_LUHN}"
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?i)@|at[\])}]| at [a-z0-9-]{1,63}+(?:\.\w| ?[\[({]| dot )",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{1,63}}+){{1,5}}(?!@)",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        rf"(?<![\w.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?!\w|\.[0-9])",
    ),
    CandidateGenerator(
        "ip", ":", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<!\w)(?:[0-9]{13,19}+|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![\w+.-])(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{1,5}[ ./-]?)"
        r"[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?!\w)",
    ),
)

# Context keywords that precede each PII kind, plus those that precede non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "address", "client", "login from"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "other": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "build",
        "tracking",
        "total",
        "date",
        "id",
    ),
}
UNITS = ("eur", "usd", "km", "kg", "ms", "bytes", "people")


def _count_matches(pattern: str) -> str:
    return f"regexp_count(value, r'{pattern}')"


def _preceded_by(words: tuple[str, ...]) -> str:
    return rf"before RLIKE r'(?iu)(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})[^0-9\n]{{0,16}}$'"


FEATURES = {
    **{f"is_{kind}": f"kind = {i}" for i, kind in enumerate(KINDS)},
    "length": "length(value)",
    "digits": "length(digits)",
    "letters": _count_matches("[A-Za-z]"),
    "groups": "size(parts)",
    "first_group": "length(parts[0])",
    "second_group": "length(get(parts, 1))",
    "last_group": "length(element_at(parts, -1))",
    "longest_group": "array_max(transform(parts, part -> length(part)))",
    "first_digit": "try_cast(left(digits, 1) AS int)",
    "leading_plus": "startswith(value, '+')",
    "spaces": _count_matches(" "),
    "dots": _count_matches(r"\."),
    "dashes": _count_matches("-"),
    "colons": _count_matches(":"),
    "double_colon": "contains(value, '::')",
    "brackets": _count_matches(r"[\[({]"),
    "at_signs": _count_matches("@"),
    "spelt_dots": _count_matches(r"(?i)\bdot\b"),
    "passes_luhn": _LUHN,
    "valid_octets": _VALID_OCTETS,
    "has_year": r"value RLIKE r'^(19|20)[0-9]{2}\D|^[0-9]{1,2}\D[0-9]{2}\D(19|20)[0-9]{2}'",
    "usual_domain": r"value RLIKE r'(?i)\b(com|org|net|edu|gov|info|[a-z]{2})$'",
    **{f"after_{kind}_cue": _preceded_by(words) for kind, words in CUES.items()},
    "before_unit": rf"after RLIKE r'(?i)^ ?({'|'.join(UNITS)})\b'",
}


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return candidates per ``doc``, with ``kind`` (an index), ``start``, ``stop``, ``base`` and ``features``.

    Offsets are in code points and are computed as running sums of match and gap lengths, so only
    the matches and their context are shuffled, never the full texts.
    """
    prefilter_cols = {
        clue: f"clue_{i}"
        for i, clue in enumerate(dict.fromkeys(gen.clue for gen in GENERATORS))
    }
    flagged = texts.withColumns(
        {name: col("text").rlike(clue) for clue, name in prefilter_cols.items()}
    )
    generator_ids = [
        when(col(prefilter_cols[gen.clue]), i) for i, gen in enumerate(GENERATORS)
    ]
    exploded = flagged.select(
        "doc", "text", explode(array(*generator_ids)).alias("generator")
    )
    extracted = extend(
        exploded.filter("generator IS NOT NULL"),
        found=_select_by_generator(
            [regexp_extract_all("text", lit(gen.pattern), 0) for gen in GENERATORS]
        ),
        gaps=_select_by_generator([split("text", gen.pattern) for gen in GENERATORS]),
    )
    matches = extracted.selectExpr(
        "doc",
        "generator",
        f"""inline(transform(found, (value, n) -> named_struct(
            'n', n, 'value', value, 'advance', length(gaps[n]) + length(value),
            'before', right(gaps[n], {_CONTEXT_CHARS}), 'after', left(gaps[n + 1], {_CONTEXT_CHARS}))))""",
    )
    with_offsets = extend(
        matches.repartition("doc").distinct(),
        stop="cast(sum(advance) OVER (PARTITION BY doc, generator ORDER BY n) AS int)",
        kind=_select_by_generator([lit(KINDS.index(gen.kind)) for gen in GENERATORS]),
        base=_select_by_generator([lit(gen.rule is not None) for gen in GENERATORS]),
        digits="regexp_replace(value, '[^0-9]', '')",
        parts="regexp_extract_all(value, '[A-Za-z0-9]+', 0)",
    )
    features_sql = ", ".join(
        f"coalesce(cast({sql} AS double), -1)" for sql in FEATURES.values()
    )
    validated = with_offsets.filter(
        _select_by_generator([expr(gen.rule or "true") for gen in GENERATORS])
    )
    candidates = extend(
        validated,
        start="stop - length(value)",
        features=f"if(base, null, array({features_sql}))",
    )
    return candidates.select("doc", "kind", "start", "stop", "base", "features")


def _select_by_generator(values: list[Column]) -> Column:
    return coalesce(
        *(when(col("generator") == i, value) for i, value in enumerate(values))
    )
