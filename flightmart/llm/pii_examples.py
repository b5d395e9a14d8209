"""Synthetic training data for the PII tagger, for users without labelled examples.

All names and numbers are randomly generated. The tagger uses only word shapes and a few context
keywords, so what matters is the format of each kind of PII and of similar-looking non-PII text.
"""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Template placeholders: # is a digit, % a word, ^ an uppercase letter and ? a hexadecimal digit.
PII_TEMPLATES = {
    "address": (
        "# ^% Road",
        "## ^% Avenue",
        "## ^% Lane",
        "## ^% Place",
        "### ^% St",
        "### ^% Street",
        "### ^% ^% Drive",
        "#### ^% Blvd",
        "#### ^% Street",
        "#### ^% ^% Way",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "email": (
        "%@%.%",
        "%.%@%.%",
        "%##@%.%.%",
        "^%_^%@%-%.%",
        "% [at] % [dot] %",
        "%.% (at) % (dot) %",
        "% at % dot %",
        "%.% [at] %.%",
    ),
    "ip": (
        "1##.1#.#.#",
        "1#.#.1##.##",
        "1##.1##.1##.1##",
        ":".join(["????"] * 8),
        "2###:???::????:???:????",
        "fe80::????:????:????:????",
    ),
    "name": ("^% ^%", "^% ^%", "^% ^. ^%", "^% ^%-^%", "^%"),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# ### ### ####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "0# ## ## ## ##",
        "0## #### ####",
        "0## ########",
        "0### ### ####",
        "0#### ######",
        "(0#) #### ####",
    ),
    "ssn": ("###-##-####",),
}
# Context that may precede each kind of PII. Only names need context to be recognized.
CONTEXT_PREFIXES = {
    "address": ("", "", "lives at", "address:", "send it to"),
    "card": ("", "", "card", "Visa", "card number:"),
    "email": ("", "", "write to", "email:", "contact"),
    "ip": ("", "", "host", "IP", "from server"),
    "name": (
        *(
            "Mr.",
            "Mrs.",
            "Ms",
            "Dr.",
            "Herr",
            "Dear",
            "my name is",
            "Name:",
            "Regards,",
        ),
        *("Author:", "Contact:", "Recipient:"),
    ),
    "phone": ("", "", "call", "Tel.", "phone:", "or fax"),
    "ssn": ("", "", "SSN", "social security number"),
}
# Hard negatives: text that resembles PII but is not.
NEGATIVE_TEMPLATES = (
    "####",
    "##",
    "###",
    "#",
    "##.##",
    "#.#",
    "#,###,###",
    "$###.##",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "####-####",
    "###-###",
    "(####)",
    "(###)",
    "## ## ##",
    "### ### ###",
    "+##",
    "version #.#.#",
    "^% #.#",
    "order ##########",
    "invoice ###-######",
    "ISBN ###-#-##-######-#",
    "id ????????-????-????-????-????????????",
    '% = "????????????????????????????????"',
    "https://%.%/%",
    "%.%",
    "@%",
    "^% ^%",
    "^% ^% ^%",
    "the ^^^ ^% ^%",
    "## ^% ^%",
    "^^ ^^-^^",
    "% at % at %",
    "at ^%",
    "at ##:##",
    "a dot",
    "is ^%",
    "^% At ^% Is ^%",
    "the name of",
    "dear",
    "the street",
    "a long drive",
    "Road",
    "call",
    "card",
    "0#",
    "0###",
    "0.## #.##",
    "## ## ## ## ##",
    "#### #### ###",
    "^%: ^% ^%",
    "Contact ^% ^%",
    "| Contact | ^% ^%",
    "the author",
    "the ^% Court",
    "this way",
    "a place",
    "|",
    "-",
)
# Filler text around the values, including context keywords that are also common words.
PROSE_TEMPLATES = (
    *["%"] * 20,
    *["%,", "%. ^%"] * 3,
    *["%. ^%. ^%", "%:", '"%"', "%!", "%*** %&&&", "^^^^", "^^^!", "% | ^% |"],
    *["at", "at", "at,", "at. ^%", "%. At", "AT", "is", "is", "is. ^%", "%. Is", "am"],
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` labelled with their PII ``spans`` (kind, start, end)."""
    rng = Random(seed)
    rows = pd.DataFrame(
        [_generate_example(rng) for _ in range(n_examples)], columns=["text", "spans"]
    )
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    return spark.createDataFrame(rows, schema)


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text = rng.choice(["", _fill_template("^% ", rng)]) + _generate_prose(rng)
    spans = []
    for _ in range(rng.randint(1, 3)):
        if rng.random() < 0.5:
            text += _fill_template(rng.choice(NEGATIVE_TEMPLATES), rng)
        else:
            kind = rng.choice(list(PII_TEMPLATES))
            text += f"{rng.choice(CONTEXT_PREFIXES[kind])} ".lstrip()
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            spans.append((kind, len(text), len(text) + len(value)))
            text += value
        if rng.random() < 0.15:
            return text + rng.choice(["", "."]), spans
        text += _fill_template(
            rng.choice([" % ", " % ", ", % ", ". ^% "]), rng
        ) + _generate_prose(rng)
    return text.rstrip() + ".", spans


def _generate_prose(rng: Random) -> str:
    templates = rng.choices(PROSE_TEMPLATES, k=rng.randint(0, 3))
    return _fill_template("".join(f"{template} " for template in templates), rng)


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "%":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8)))
        return rng.choice(
            {"#": digits, "^": ascii_uppercase, "?": digits + "abcdef"}[match[0]]
        )

    return re.sub(r"[#%^?]", fill_placeholder, template)
