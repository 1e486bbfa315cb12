"""Synthetic training data for the PII tagger, for users without a labelled dataset of their own.

All values are randomly generated. The tagger uses only word shapes and a few context keywords, so
random letters are sufficient as filler text. The examples also include hard negatives that
resemble PII, such as dates, version numbers and prices.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Placeholders: # is a digit, ~ a word and ^ a capitalised word. Angle brackets mark the PII span.
TEMPLATES = {
    "email": (
        "<~@~.~>",
        "<~.~@~.~>",
        "<~.##@~#.~.~>",
        "<^_^@~-~.~>",
        "email: <~##@~.~>",
        "<~ [at] ~ [dot] ~>",
        "<~.~ (at) ~.~>",
        "<~[at]~.~>",
    ),
    "ip": (
        "<##.##.###.#>",
        "<1##.1##.#.##>",
        "<1##.##.1##.1##>",
        "ip <#.#.#.#>",
        "<##.#.##.1##>",
    ),
    "card": (
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "card <###############>",
        "<#### ###### #####>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "tel: <##### ######>",
        "phone <### ### ####>",
        "call <###-####>",
        "fax: <##########>",
    ),
    "ssn": ("<###-##-####>", "ssn: <#########>", "SSN <### ## ####>"),
    "person": (
        "Mr. <^ ^>",
        "Mrs. <^>",
        "Ms <^ ^>",
        "Dr. <^ ^>",
        "Prof. <^>",
        "Herr <^ ^>",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "Version #.#.",
    "version #.",
    "v#.##.#",
    "#.#.#",
    "$###.##",
    "#,###,###",
    "##%",
    "####",
    "###",
    "##",
    "####-####",
    "(####)",
    "#########",
    "ISBN ###-#-##-######-#",
    "order ##########",
    "@~",
    "~.~",
    "www.~.~/~",
    '~ = "#~##~#~###~#"',
    "^ ^",
    "^. ^ ^",
    "~ | ^ | ~",
    "~*** ^###",
    "AB!! CDE.!!",
    "call ~",
    "card ~",
    "phone ^",
    "email ~",
)


def generate_synthetic_examples(
    spark: SparkSession, num_lines: int = 1_200, seed: int = 0
) -> DataFrame:
    """Generate ``num_lines`` rows of ``text`` and PII ``spans``, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_line(rng) for _ in range(num_lines)], LABELLED_SCHEMA
    )


def _generate_line(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        for _ in range(rng.randint(0, 4)):
            text += _fill_template(
                rng.choice(("~ ", "~ ", "~ ", "^ ", "~, ", "~. ^ ")), rng
            )
        if rng.random() < 0.5:
            kind = rng.choice(list(TEMPLATES))
            prefix, value = (
                _fill_template(rng.choice(TEMPLATES[kind]), rng).rstrip(">").split("<")
            )
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value
        else:
            text += _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
        text += rng.choice((" ", " ", " ", ", ", ". "))
    return text + _fill_template(rng.choice(("", "~.", "~ ~.")), rng), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "#":
            return rng.choice(string.digits)
        if char not in "~^":
            return char
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 8)))
        return word.capitalize() if char == "^" else word

    return "".join(map(expand_placeholder, template))
