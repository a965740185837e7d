"""Synthetic training examples for an unannotated corpus, built by inserting fake values into its own passages.

PII values are inserted with or without a context keyword. Hard negatives such as order numbers,
dates and amounts are inserted the same way, so that a model must learn both format and context.
"""

from __future__ import annotations

import string
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, lit

from txwatch.llm.boosting import bounded_sample
from txwatch.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PREFILTER_PATTERN,
    NEGATIVE_KEYWORDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from txwatch.llm.texts import sanitize_text

PASSAGE_CHARS = 400
FILLER_WORDS = "please see the notes that were sent with it and let us know".split()
KEYWORD_SEPARATORS = (
    " ",
    " ",
    ": ",
    ": ",
    " is ",
    " no. ",
    " number ",
    " me on ",
    " = ",
    ":\n",
)

# In a template, each wildcard expands to one of its characters. In addition, * expands to a word from the passage,
# ? to a valid Luhn check digit and ! to an invalid one.
WILDCARDS = {
    "#": string.digits,
    "%": string.digits[2:],
    "^": string.ascii_uppercase,
    "~": string.hexdigits[:16],
}

CARD_TEMPLATES = (
    "%##############?",
    "5### #### #### ###?",
    "4###-####-####-###?",
    "5###.####.####.###?",
    "37## ###### ####?",
)
MISTYPED_CARD_TEMPLATES = tuple(
    template.replace("?", "!") for template in CARD_TEMPLATES
)
DATE_TEMPLATES = (
    "19##-0%-1#",
    "1#.0%.19##",
    "%/2#/19##",
    "0%/1#/200#",
    "1# March 19##",
    "June %, 200#",
    "2#. Mai 19##",
)
AMERICAN_PHONE_TEMPLATES = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "1-8##-%##-####",
    "+1 (###) ###-####",
)
EUROPEAN_PHONE_TEMPLATES = (
    "0% ## ## ## ##",
    "0%# #### ####",
    "0%# #######",
    "(0%#) #### ####",
    "0%##/#######",
    "07### ######",
)

# Templates that are PII in any context, and templates that are PII only after a context keyword.
UNAMBIGUOUS_PII_TEMPLATES = {
    "email": (
        "* [at] * [dot] com",
        "*.*(at)*(dot)org",
        "* at * dot com",
        "* dot * AT * DOT net",
        "*## @ *.de",
        "*[at]*.*.fr",
        "*é@*.es",
    ),
    "ip": (
        "2~~~:~~~:~~~~:~:~~~~:~~~~:~~~:~~~~",
        "2001:~~~::~~~~:~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": CARD_TEMPLATES,
    "phone": AMERICAN_PHONE_TEMPLATES + EUROPEAN_PHONE_TEMPLATES,
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 ^^^^ #### #### #### ##",
    ),
    "national_id": ("###-##-####",),
}
CONTEXTUAL_PII_TEMPLATES = {
    "card": MISTYPED_CARD_TEMPLATES,
    "phone": ("%#########", "0%#########", "%## ### ###", "%## ## ## ##", "%##-####"),
    "national_id": ("%########", "%## ## ####", "^########", "########^"),
    "birth_date": DATE_TEMPLATES,
}

# Templates that are not PII without a context keyword, and templates that are not PII after a negative keyword.
HARD_NEGATIVE_TEMPLATES = (
    *(
        template
        for templates in CONTEXTUAL_PII_TEMPLATES.values()
        for template in templates
    ),
    *(
        "###############!",
        "############!",
        "1#########",
        "1## ### ###",
        "%## ###",
        "19##-20##",
        "0.########",
    ),
    *(
        "1#:2#:3#",
        "~~:~~:~~:~~:~~:~~",
        "3##.%##.#.##",
        "978-#-###-#####-#",
        "19## 19## 20## 20#!",
        "~" * 40,
    ),
    *(
        "* at * dot product",
        "* at 1#.3#",
        "*@%.#.##",
        "^^## #### #### ####",
        "%## 1## %## 1##",
        "# * 1###",
    ),
)
CONTEXTUAL_NEGATIVE_TEMPLATES = (
    *HARD_NEGATIVE_TEMPLATES,
    *("%##-%##-####", "###-##-####", "0%# #######") * 4,
)

# Numbers placed right next to a fixed-length value, which makes the strict recognizers miss it.
ADJACENT_NUMBER_TEMPLATES = ("#####", "1#/2#", "###############!")


class Example(NamedTuple):
    """A text and the (kind, start, end) of every PII span in it."""

    text: str
    spans: frozenset[tuple[str, int, int]]


def generate_synthetic_examples(
    documents: DataFrame,
    n_examples: int = 5_000,
    max_passages: int = 500,
    seed: int = 0,
) -> list[Example]:
    """Generate examples with context from up to `max_passages` sampled texts, or filler words if there are none."""
    excerpts = documents.select(
        left(sanitize_text("text"), lit(PASSAGE_CHARS)).alias("passage")
    )
    sample = bounded_sample(excerpts, documents.count(), max_passages, col("passage"))[
        "passage"
    ].to_pylist()
    passages = [
        [word for word in passage.split() if not PREFILTER_PATTERN.search(word)]
        for passage in sample
    ]
    passages, rng = [words for words in passages if any(map(str.isalpha, words))] + [
        FILLER_WORDS
    ], Random(seed)
    return [_generate_example(rng.choice(passages), rng) for _ in range(n_examples)]


def _sample_case(rng: Random) -> tuple[str | None, tuple[str, ...], tuple[str, ...]]:
    """Sample a PII kind, or None for a hard negative, with the templates and keywords to choose from."""
    unambiguous_kind = rng.choice(list(UNAMBIGUOUS_PII_TEMPLATES))
    contextual_kind = rng.choice(list(CONTEXTUAL_PII_TEMPLATES))
    case_weights = {
        (unambiguous_kind, UNAMBIGUOUS_PII_TEMPLATES[unambiguous_kind], ()): 25,
        (
            unambiguous_kind,
            UNAMBIGUOUS_PII_TEMPLATES[unambiguous_kind],
            CONTEXT_KEYWORDS[unambiguous_kind],
        ): 10,
        (
            contextual_kind,
            CONTEXTUAL_PII_TEMPLATES[contextual_kind],
            CONTEXT_KEYWORDS[contextual_kind],
        ): 20,
        (None, HARD_NEGATIVE_TEMPLATES, ()): 30,
        (None, CONTEXTUAL_NEGATIVE_TEMPLATES, NEGATIVE_KEYWORDS): 15,
    }
    return rng.choices(list(case_weights), case_weights.values())[0]


def _generate_example(words: list[str], rng: Random) -> Example:
    kind, templates, keywords = _sample_case(rng)
    template = rng.choice(templates)
    position = rng.randrange(len(words) + 1)
    value = _fill_template(template, words, rng)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    prefix = "".join(f"{word} " for word in words[max(0, position - 5) : position])
    suffix = rng.choice([" ", " ", ". ", ", ", "\n"]) + " ".join(
        words[position : position + 2]
    )
    if keywords:
        prefix += rng.choice([str.lower, str.title, str.upper])(
            rng.choice(keywords)
        ) + rng.choice(KEYWORD_SEPARATORS)
    elif (
        template in CARD_TEMPLATES + MISTYPED_CARD_TEMPLATES + AMERICAN_PHONE_TEMPLATES
        and rng.random() < 0.5
    ):
        number = _fill_template(rng.choice(ADJACENT_NUMBER_TEMPLATES), words, rng)
        prefix, suffix = rng.choice(
            [(f"{prefix}{number} ", suffix), (prefix, f" {number}{suffix}")]
        )
    spans = {(kind, len(prefix), len(prefix) + len(value))} if kind else set()
    return Example(prefix + value + suffix, frozenset(spans))


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    value = ""
    for char in template:
        if char == "*":
            options = [word.lower() for word in words if word.isalpha()]
        elif char in "?!":
            options = [
                digit
                for digit in string.digits
                if passes_luhn(extract_digits(value) + digit) == (char == "?")
            ]
        else:
            options = WILDCARDS.get(char, char)
        value += rng.choice(options)
    return value
