"""Generate synthetic PII training examples from an unlabelled corpus.

Corpus excerpts are labelled with the regex patterns. Synthetic PII, including formats that the
patterns miss, is inserted between their words, as are non-PII lookalikes (hard negatives).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

from riskpanel.llm.pii_patterns import luhn_remainder, pattern_spans
from riskpanel.llm.tagger import Span

# Template placeholders: 9 is a digit, ~ a hex digit, ^ an uppercase letter or digit, * a short
# word and ! a top-level domain.
PII_TEMPLATES = {
    "email": (
        *("*@*.!", "*.*99@*.*.!", "* @ *.!", "*[at]*.!", "*(at)*.!", "*.*[at]*[dot]!"),
        *("* [at] * [dot] !", "*_* (at) * (dot) !", "*.* [at] *.!"),
    ),
    "ip": (
        *(
            "199.99.9.199",
            "99[.]199[.]9[.]99",
            "199[.]99[.]199[.]9",
            "fe80::~~~:~~~~:~~~~:~~~~",
        ),
        *("2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~", "2~~~:~~~:~~::~~~~:~"),
    ),
    "card": (
        *("4999 9999 9999 9999", "5999-9999-9999-9999", "4999.9999.9999.9999"),
        *("4999/9999/9999/9999", "3999.999999.99999", "4999999999999999"),
    ),
    "phone": (
        *(
            "(999) 999-9999",
            "999-999-9999",
            "999.999.9999",
            "1-999-999-9999",
            "099 9999 9999",
        ),
        *("09 99 99 99 99", "0999/9999999", "0099 99 9999999", "+1 (999) 999-9999"),
    ),
}
NON_PII_TEMPLATES = (
    *(
        "99:99:99",
        "9.9",
        "9.99.9",
        "v9.9.999",
        "9,999,999.99",
        "$999.99",
        "99%",
        "9999",
        "99",
    ),
    *(
        "~" * 18,
        "~" * 40,
        "^" * 20,
        "*=" + "~" * 12,
        "@*",
        "*.!",
        "https://*.!/*/99",
        "(*)",
        "[*]",
    ),
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "info")
_ALPHABETS = {"9": digits, "~": digits + "abcdef", "^": ascii_uppercase + digits}
_NON_PII_FRACTION = 0.3


def generate_fake_value(kind: str | None, rng: Random) -> str:
    """Generate a synthetic PII value of the given kind, or a non-PII value for ``None``."""

    def expand(symbol: str) -> str:
        if symbol == "*":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(
            _TOP_LEVEL_DOMAINS if symbol == "!" else _ALPHABETS.get(symbol, symbol)
        )

    value = "".join(
        map(expand, rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES))
    )
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
        )
    return value


def generate_labelled_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` (text, spans) pairs, each an excerpt with one synthetic value inserted."""
    rng, examples = Random(seed), []
    for excerpt in rng.choices(excerpts or [""], k=count):
        words = excerpt.split(" ")
        insert_at = rng.randint(0, len(words))
        prefix = " ".join(words[:insert_at]) + rng.choice(
            [" "] * 6 + ["\n", ": ", ' "']
        )
        suffix = rng.choice([" "] * 5 + ["\n", ". ", ", ", '" ']) + " ".join(
            words[insert_at:]
        )
        kind = (
            None
            if rng.random() < _NON_PII_FRACTION
            else rng.choice(list(PII_TEMPLATES))
        )
        head = prefix + generate_fake_value(kind, rng)
        spans = pattern_spans(prefix.ljust(len(head), "\n") + suffix)
        examples.append(
            (head + suffix, spans + [Span(kind, len(prefix), len(head))] * bool(kind))
        )
    return examples
