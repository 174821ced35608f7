"""Synthetic PII training data for use when no annotated texts are available. All values are generated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shiftpay.llm.pii_candidates import CUES, UNITS, luhn_sum
from shiftpay.toolkit.frames import extend

# Templates for PII values and hard negatives. Placeholders: `#` is any digit, `%` a digit from
# 2 to 9, `*` a letter, `&` a hexadecimal digit and `!` a Luhn check digit.
NOTATIONS = {
    "email": (
        "***** [at] ****** [dot] com",
        "****.******(at)*****.org",
        "*******## at ***** dot net",
        "*** at **** dot ****** dot edu",
        "******{at}********{dot}de",
        "*****.* @ *******.com",
        "******@****[.]fr",
    ),
    "ip": (
        "1##[.]%#[.]1##[.]%",
        "%#.1##.%[.]%#",
        "%# dot 1## dot %# dot 1##",
        "2&&&:&&&:&&&&:&&&&:&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&:&&::&&&",
        "fe80::&&&&:&&&:&&&&:&&&&",
    ),
    "card": (
        "4##############!",
        "5##############!",
        "37############!",
        "4###########!",
        "4### #### #### ###!",
        "5###-####-####-###!",
        "6###.####.####.###!",
        "34## ###### ####!",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "%## %## ####",
        "1-%##-%##-####",
        "+1 (%##) %##-####",
        "+%# %# #### ####",
        "0%# #### ####",
        "0%##/#######",
        "0% ## ## ## ##",
    ),
    "other": (
        "***** at *******.com",
        "******** at ****.*******",
        "**** at ***.**",
        "*****@%.#.#",
        "%.##.%##.9##",
        "1#:3#:2#",
        "&&:&&:&&:&&:&&:&&",
        "add::face",
        "20##-0%-1#",
        "1#.0%.19##",
        "20##-1#-2# 1#",
        "19##-20##",
        "19## 19## 20## 20##",
        "%# ### ###",
        "%.###.###.###",
        "%##.##",
        "%.#######",
        "%## ###",
        "%##-%##",
        "%# %# %# %#",
        "978-#-###-#####-#",
        "978##########",
        "1############",
        "%###############",
        "%### #### #### ####",
        "%#################",
        "%####",
        "%#######",
        "%#########",
    ),
}
# Unformatted digits are labelled as a phone number only when preceded by a context keyword.
_CUED_PHONE = "%#########"
_NEUTRAL_WORDS = ("and", "the", "of", "was", "see", "with", "und", "de", "it is", "to")


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000
) -> DataFrame:
    """Generate short texts (``doc_id``, ``text``) with ground-truth ``spans`` for ``fit_span_model``."""
    templates = [
        (kind, notation, False)
        for kind, notations in NOTATIONS.items()
        for notation in notations
    ]
    templates.append(("phone", _CUED_PHONE, True))
    choices = [
        struct(
            lit(kind).alias("kind"),
            lit(notation).alias("notation"),
            lit(needs_cue).alias("cued"),
        )
        for kind, notation, needs_cue in templates
    ]
    sampled = spark.range(0, n_examples, numPartitions=1).select(
        "id", inline(array(_pseudorandom_choice(choices, "form")))
    )
    cue = coalesce(
        *(
            when(sampled.kind == kind, _pseudorandom_choice(words, "cue"))
            for kind, words in CUES.items()
        )
    )
    has_unit = (sampled.kind == "other") & (_pseudorandom_int("has unit", 4) == 0)
    rendered = extend(
        sampled,
        lead=when(sampled.cued | (_pseudorandom_int("has cue", 2) == 0), cue).otherwise(
            _pseudorandom_choice(_NEUTRAL_WORDS, "lead")
        ),
        gap=_pseudorandom_choice((" ", " ", ": ", ", ", " is ", ".\n"), "gap"),
        trail=when(has_unit, _pseudorandom_choice(UNITS, "unit")).otherwise(
            _pseudorandom_choice(_NEUTRAL_WORDS, "trail")
        ),
        value="""array_join(transform(split(notation, ''), (sign, n) -> CASE sign
            WHEN '#' THEN char(ascii('0') + pmod(xxhash64(id, n), 10))
            WHEN '%' THEN char(ascii('2') + pmod(xxhash64(id, n), 8))
            WHEN '*' THEN char(ascii('a') + pmod(xxhash64(id, n), 26))
            WHEN '&' THEN lower(hex(pmod(xxhash64(id, n), 16)))
            ELSE sign END), '')""",
    )
    padded_digits = "regexp_replace(value, '[^0-9]', '') || '0'"
    check_digit = f"pmod(-{luhn_sum(padded_digits)}, 10)"
    span_sql = "named_struct('kind', kind, 'start', length(lead || gap), 'stop', length(lead || gap || value))"
    return rendered.selectExpr(
        "id AS doc_id",
        f"concat(lead, gap, replace(value, '!', cast({check_digit} AS string)), ' ', trail) AS text",
        f"if(kind = 'other', array(), array({span_sql})) AS spans",
    )


def _pseudorandom_int(salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(upper_bound)).cast("int")


def _pseudorandom_choice(choices: Sequence[str | Column], salt: str) -> Column:
    return array(*map(lit, choices))[_pseudorandom_int(salt, len(choices))]
