"""Synthetic labelled sentences for training the PII detector when no labelled data is available.

All values are randomly generated, not taken from real people. The sentences mix PII with hard
negatives (similar-looking non-PII values), with and without context keywords.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.personal_data_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    NEGATIVE_CONTEXT_KEYWORDS,
    passes_luhn,
)
from tillhouse.sources.tables import create_literal_df

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template placeholders: # = digit, N = digit from 2 to 9, % = hex digit, W = word, T = top-level
# domain, B = integer from 0 to 255, and Y, M and D = year, month and day.
_PII_TEMPLATES = (
    (
        *("W@W.T", "W.W##@W.W.T", "W_W+W@W-W.T", "Wé.W@W.T", "W@WüW.T", "W @ W.T"),
        *(
            "W [at] W [dot] T",
            "W(at)W.T",
            "W.W[at]W[.]T",
            "W at W dot T",
            "W dot W at W dot T",
        ),
    ),
    (
        *("B.B.B.B", "B[.]B[.]B[.]B", "B.B.B[.]B", "B dot B dot B dot B"),
        *(
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2%%%:%%%::%%%%:%%",
            "fe80::%%%%:%%%:%%%%",
        ),
    ),
    (
        *("################", "#### #### #### ####", "####-####-####-####"),
        *("####.####.####.####", "3### ###### #####", "################"),
    ),
    (
        *("+1 (###) ###-####", "+N# ## #### ####", "+N##########", "+1-N##-###-####"),
        *(
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
            "1-8##-###-####",
            "0N## #######",
        ),
        *("0# ## ## ## ##", "0N# #### ####", "00N# ### #######", "0N#/#######"),
    ),
)
# Ambiguous formats that need a preceding keyword to identify them as a phone number or as non-PII.
_CONTEXTUAL_PHONE_TEMPLATES = ("N#########", "N##-####", "N## ### ###", "N## ### ####")
_CONTEXTUAL_NON_PII_TEMPLATES = ("################", "###-###-####", "####-####-####")
_NON_PII_TEMPLATES = (
    *(
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "M:D:D",
        "Y-Y",
        "Y Y Y Y",
        "(Y) ###-###",
    ),
    *(
        "#######",
        "########",
        "#########",
        "1#########",
        "############",
        "1############",
    ),
    *(
        "##############",
        "##################",
        "978-#-###-#####-#",
        "###-#######-#######",
    ),
    *(
        "N ### ###",
        "N#.###.###",
        "#.########",
        "##.######",
        "0.################",
        "#####-####",
    ),
    *(
        "## ## ## ## ## ## ##",
        "### ### ### ### ###",
        "B B B B B B",
        "#.## #.## #.## #.##",
    ),
    *("#.#.####.###", "N##.9##.B.B", "%%:%%:%%:%%:%%:%%", "W[#::#]", "W[::#]", "#:#:#"),
    *("W@W", "W @ ##.##", "W @W", "W @ W", "W at W dot", "W-#######", "W/########/W"),
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "edu", "info")
_VALUE_PREFIXES = (" ", " ", " ", " ", ": ", "\n", ". ", ", ", " | ", "=", ' "', "** ")
_VALUE_SUFFIXES = ("", "", "", "", ".", ",", ";", "!!", '"', "***")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` sentences with labelled PII spans, using ``EXAMPLE_SCHEMA``."""
    rng = Random(seed)
    return create_literal_df(
        spark, [_generate_sentence(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_sentence(rng: Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, keyword, value = _value(rng)
        context_words = [_random_word(rng) for _ in range(rng.choice((0, 1, 2, 3, 3)))]
        if keyword:
            context_words += [keyword.title() if rng.random() < 0.3 else keyword]
            context_words += [_random_word(rng)] if rng.random() < 0.3 else []
        text = " ".join([text, *context_words]).lstrip()
        text += rng.choice(_VALUE_PREFIXES) if text else ""
        if kind is not None:
            spans.append(
                {"kind": KINDS[kind], "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice(_VALUE_SUFFIXES)
    return (
        " ".join([text, *(_random_word(rng) for _ in range(rng.randint(0, 2)))]),
        spans,
    )


def _value(rng: Random) -> tuple[int | None, str | None, str]:
    """Return a random kind (None for non-PII), an optional context keyword and a matching value."""
    has_keyword = rng.random() < 0.45
    if rng.random() < 0.45:
        templates = _NON_PII_TEMPLATES + (
            _CONTEXTUAL_NON_PII_TEMPLATES * 3 if has_keyword else ()
        )
        keyword = rng.choice(NEGATIVE_CONTEXT_KEYWORDS) if has_keyword else None
        return None, keyword, _fill_template(rng.choice(templates), rng)
    kind = rng.choices(range(len(KINDS)), (2, 2, 3, 5))[0]
    templates = _PII_TEMPLATES[kind]
    if has_keyword and KINDS[kind] == "phone":
        templates += _CONTEXTUAL_PHONE_TEMPLATES
    template = rng.choice(templates)
    value = _fill_template(template, rng)
    # A mistyped card number still leaks its other digits, so only half get a valid check digit.
    if KINDS[kind] == "card" and rng.random() < 0.5:
        value = next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    return kind, rng.choice(CONTEXT_KEYWORDS[kind]) if has_keyword else None, value


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "%": lambda: f"{rng.randrange(16):x}",
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "B": lambda: str(rng.randrange(256)),
        "Y": lambda: str(rng.randint(1950, 2030)),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
