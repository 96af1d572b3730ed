"""A small synthetic training set for the PII tagger, for use until a team has labelled its own data.

The tagger only sees word shapes, so random letters and digits in common formats train it as well as
real data would. All values are synthetic.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# Templates by PII kind. "#" is a digit, "9" a number up to 255, "%" a hex digit, "~" a word, "^" a capitalised
# word, and "{a|b}" a random choice. "<" and ">" delimit the labelled span; the rest is context.
_FORMATS = {
    "email": [
        "<{~|~.~|~.##|~_~|~##}@{~|~#.~|~-~}.{com|org|net|~}>",
        "<{~|~.~} {[at]|(at)} ~ {[dot]|(dot)} {com|org}>",
        "<{~|~.~}{[at]|(at)| [at] | (at) }~.{com|org}>",
        "<~ at ~ dot {com|org}>",
    ],
    "ip": [
        "<9.9.9.9>",
        "<%%%%:%%%%:%%%:%%%%:%:%%%%:%%%:%%%%>",
        "<%%%%:%%%::{%|%%%%:%%%|%%:%%%%}>",
    ],
    "card": [
        "{card |visa |}<{#### #### #### ####|####-####-####-####|####.####.####.####|#### ###### #####}>"
    ],
    "phone": [
        "{call |tel: |phone ||}<{(###) ###-####|###-###-####|###.###.####|#-###-###-####}>",
        "{call |tel: ||}<+{#|##} {(###) ###-####|### ### ####|## #### ####}>",
        "{call|tel:|tel.|phone:|fax|mobile} <{##########|###-####|### ### ####|#### ######|## ## ## ## ##}>",
    ],
    "national_id": [
        "{ssn |SSN: ||}<###-##-####>",
        "{ssn|SSN:} <{#########|### ## ####}>",
    ],
    "name": [
        "{Mr.|Mrs.|Ms|Dr.|Prof.|Herr|Mme} <{^|^ ^|^ ^-^}>",
        "{Name:|name is|Dear|Regards,|signed} <^ ^>",
    ],
    "address": ["<{#|##|###|####} {^|^ ^} {Street|Avenue|Road|Lane|Blvd}>"],
}
# Templates for text that resembles PII but must not be tagged.
_HARD_NEGATIVES = [
    "{####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-####|#.#.#|#.##|#.#.|#,###,###|$##.##|(####)|# ### ###}",
    "{#|##|###|####|#####|######|#########|##########|################|+#|+##|-##|#-#|## ##|^ #|^-#.#|## ^|### ^ ^}",
    "{version|order|invoice|ISBN|ref|page|id} {#.#.#.#|#.#|##########|###-#-##-######-#|###-####|##|####-####-####}",
    '{token|~} = "{%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%|~}"',
    "{https://~.com/~|www.~.org|~.~|@~|~@~|~ @ ##|~::~|~: ~|~_~|~-~|~/~|at ~.com}",
    "{at|at|At|dot|net|call|phone|card|name|dear|miss|road|street|drive|signed|cell|com|ms|dr} {~|~ ~|~. ^|at ~}",
    '{^ ^|^ ^ ^|^, ^|^\'s|(~)|[~]|"^ ~"}',
]
_CASES = [str.lower, str.capitalize, str.upper]
_WORD_ENDS = [
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    ",",
    ",",
    ".",
    ".",
    "!!",
    "?",
    ";",
    ":",
    " |",
    " -",
    "***",
    "%%%",
    "@@@",
]


def generate_synthetic_examples(
    spark: SparkSession, lines: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` for lines of filler words mixed with PII or hard negatives."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_line(rng) for _ in range(lines)]), SCHEMA
    )


def _generate_line(rng: random.Random) -> dict:
    text, spans = _generate_filler(rng), []
    for _ in range(2):
        kind = rng.choice([*_FORMATS, *[None] * len(_FORMATS)])
        value = _fill_template(rng.choice(_FORMATS.get(kind, _HARD_NEGATIVES)), rng)
        if kind:
            spans.append(
                {
                    "kind": kind,
                    "start": len(text) + value.index("<"),
                    "end": len(text) + value.index(">") - 1,
                }
            )
        # Always follow a name with a separator, or a capitalised word after it would look like part of the name.
        suffix = rng.choice([",", ".", " and"] if kind == "name" else _WORD_ENDS)
        text += f"{re.sub('[<>]', '', value)}{suffix} {_generate_filler(rng)}"
    return {"text": text.rstrip().removesuffix(" and"), "spans": spans}


def _generate_filler(rng: random.Random) -> str:
    """Generate a few prose-like words, or occasionally a run in a single style, like a title or menu."""
    word_count = rng.randrange(6)
    styles = list(
        zip(
            rng.choices(_CASES, [12, 3, 1], k=word_count),
            rng.choices(_WORD_ENDS, k=word_count),
        )
    )
    if rng.random() < 0.15:
        styles = [(rng.choice(_CASES), rng.choice(_WORD_ENDS))] * (4 + word_count)
    return "".join(
        f"{apply_case(_random_word(rng, 1))}{suffix} " for apply_case, suffix in styles
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "9": lambda: str(rng.randrange(rng.choice([10, 100, 256]))),
        "%": lambda: rng.choice("0123456789abcdef"),
        "~": lambda: _random_word(rng, 2),
        "^": lambda: _random_word(rng, 2).capitalize(),
    }
    resolved_template = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return "".join(
        generators[char]() if char in generators else char for char in resolved_template
    )


def _random_word(rng: random.Random, min_length: int) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(min_length, 9)))
