"""A small labelled dataset used as the default training data for the personal data tagger.

Every row is synthetic: a template filled with random values and surrounded by random words. Names and streets are
random syllables, so the tagger learns word shape and context rather than memorizing names.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Templates that contain personal data. The placeholder name determines the span kind.
_POSITIVE_TEMPLATES = (
    *(
        "Mr {name}",
        "Mr. {name}",
        "Mrs. {name}",
        "Ms. {name}",
        "Dr. {name}",
        "Prof. {name}",
        "Dear {name},",
    ),
    *(
        "Herr {name}",
        "Frau {name}",
        "Monsieur {name}",
        "Madame {name}",
        "Señor {name}",
        "Señora {name}",
    ),
    *(
        "my name is {name}",
        "Name: {name}",
        "Ich heiße {name}",
        "je m'appelle {name}",
        "me llamo {name}",
    ),
    *(
        "lives at {address}",
        "Address: {address}",
        "ship it to {address}.",
        "{address}",
        "{address}",
        "{address}",
    ),
    *(
        "call {phone}",
        "Tel. {phone}",
        "Phone: {phone}",
        "reach me on {phone}.",
        "{phone}",
        "{phone}",
    ),
    *(
        "SSN {id_number}",
        "SSN: {id_number}",
        "security number is {id_number}.",
        "{id_number}",
    ),
    *(
        'token = "{secret}"',
        'password: "{secret}"',
        "api_key={secret}",
        "Bearer {secret}",
        "secret = '{secret}'",
    ),
    *("password={secret}", "{access_key}", "{access_key}"),
    *("card {card}", "{card}", "{card}", "{number} {card}", "{card} {number}"),
)
# Hard negatives: similar-looking templates with no labelled spans.
_NEGATIVE_TEMPLATES = (
    *(
        "the {title}",
        "under the {title}, Version {number}.",
        "by {title}",
        "from {title}",
        "is {title}",
        "{title}",
    ),
    *(
        "{title}, version {number}.",
        "{title} {number}",
        "{number} {title}",
        "{acronym} {title}",
        "Title: {title}",
    ),
    *(
        "{acronym} {acronym}-{acronym} {number}.",
        "in {number}",
        "costs {number}",
        "({number})",
        "order {number}",
    ),
    *(
        "{number}",
        "{number}",
        "{number}",
        "{number} {number}",
        "commit {checksum}",
        "sha256: {checksum}",
    ),
    *(
        'mode = "{word}"',
        "the street",
        "a long road",
        "call {word}",
        "name is {word}",
        "dear {word}",
        "a token {word}",
    ),
    *(
        "{word}@{word}.{word}",
        "{word}.{number}@{word}.{word}",
        "St. {title}",
        "{word}",
        "{word}",
        "{word}",
        "{word}",
    ),
    *(
        "{heading}",
        "{heading}.",
        "{word}. {heading}",
        "{title}. {title}",
        "{title}. {title}. {title}",
        "{title},",
    ),
    *("{date}", "on {date}", "{date} {number}"),
)
# Value formats for each placeholder: # is a digit, ^ a capitalised word, _ a word, ! an uppercase letter,
# % eight hexadecimal digits, * eight letters or digits, and & eight uppercase letters or digits.
_VALUE_FORMATS = {
    "name": ("^", "^ ^", "^ ^", "^ ^-^"),
    "address": (
        "## ^ Street",
        "### ^ ^ Road",
        "# ^ Avenue",
        "#### ^ Lane",
        "## rue ^",
        "Calle ^ ##",
        "^ Straße ##",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### ### ####",
    ),
    "id_number": ("###-##-####",),
    "secret": ("%%", "%%%%", "%%%%%", "***", "*****"),
    "access_key": ("!!!!&&",),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "title": ("^", "^ ^", "^ ^ ^"),
    "heading": tuple(" ".join("^" * length) for length in range(3, 12)),
    "number": (
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "#.##.#",
        "##,###",
        "##:##",
        "######",
        "###.##.#.###",
    ),
    "date": ("####-##-##", "##-##-####", "##.##.####", "##/##/####"),
    "acronym": ("!!", "!!!"),
    "checksum": ("%", "%%%%%"),
    "word": ("_",),
}
_SPAN_KINDS = {
    kind: kind for kind in ("name", "address", "phone", "id_number", "secret", "card")
} | {"access_key": "secret"}
_ALPHABETS = {
    "#": (string.digits, 1),
    "!": (string.ascii_uppercase, 1),
    "%": (string.hexdigits[:16], 8),
    "*": (string.ascii_letters + string.digits, 8),
    "&": (string.ascii_uppercase + string.digits, 8),
}
# Template words that carry no signal on their own, so they are also mixed into the filler text.
_STOP_WORDS = (
    "a",
    "at",
    "by",
    "from",
    "ich",
    "in",
    "is",
    "it",
    "je",
    "me",
    "my",
    "on",
    "st",
    "the",
    "to",
)
# Separators for the filler text: mostly spaces, plus the noise found in crawled text.
_SEPARATORS = (*" " * 12, " | ", "!! ", "*** ", "### ", "%% ", "&& ", "$$ ", " - ")


def generate_seed_examples(
    spark: SparkSession, rows_per_template: int = 16, seed: int = 0
) -> DataFrame:
    """Generate labelled examples from each template, as ``text`` and ``spans`` (``kind``, ``start``, ``end``)."""
    generator = _ExampleGenerator(seed)
    rows = [
        generator.example(template)
        for template in _POSITIVE_TEMPLATES + _NEGATIVE_TEMPLATES
        for _ in range(rows_per_template)
    ]
    # Names and titles have the same word shape, so add negatives with randomized context for each name template.
    rows += [
        generator.decoy(template)
        for template in _POSITIVE_TEMPLATES
        if "{name}" in template
        for _ in range(2 * rows_per_template)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _ExampleGenerator(random.Random):
    def example(self, template: str) -> dict:
        separator = self.choice(_SEPARATORS)
        apply_case = (
            str.upper if self.random() < 0.1 and "{name}" not in template else str
        )
        text = apply_case(self._prose(separator))
        spans = []
        for literal, field, _, _ in string.Formatter().parse(template):
            text += apply_case(literal)
            value = (
                apply_case(
                    re.sub(r"[#^_!%*&]", self._fill, self.choice(_VALUE_FORMATS[field]))
                )
                if field
                else ""
            )
            if field in _SPAN_KINDS:
                spans.append(
                    {
                        "kind": _SPAN_KINDS[field],
                        "start": len(text),
                        "end": len(text) + len(value),
                    }
                )
            text += value
        suffix = self._prose(separator, begins_sentence=text.endswith("."))
        return {
            "text": (text + separator + apply_case(suffix)).rstrip(),
            "spans": spans,
        }

    def decoy(self, template: str) -> dict:
        def randomize_letter(match: re.Match) -> str:
            return self.choice(
                string.ascii_uppercase if match[0].isupper() else string.ascii_lowercase
            )

        prefix, _, suffix = template.partition("{name}")
        return self.example(
            re.sub("[A-Za-z]", randomize_letter, prefix) + "{title}" + suffix
        )

    def _fill(self, match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            alphabet, length = _ALPHABETS[match[0]]
            return "".join(self.choices(alphabet, k=length))
        return self._word().capitalize() if match[0] == "^" else self._word()

    def _word(self) -> str:
        n_syllables = self.choice((1, 1, 2, 2, 3, 3, 4, 5, 6))
        syllables = (
            self.choice("bcdfghlmnprstv") + self.choice("aaeeiioouéü")
            for _ in range(n_syllables)
        )
        return (
            "".join(syllables)[self.randint(0, 1) :] * self.choices((1, 3), (30, 1))[0]
        )

    def _prose(self, separator: str, begins_sentence: bool = True) -> str:
        text = ""
        for _ in range(self.randint(0, 9)):
            punctuation = self.choices(("", ",", ".", ".\n"), (12, 2, 3, 1))[0]
            word = self.choice(_STOP_WORDS) if self.random() < 0.3 else self._word()
            text += (word.capitalize() if begins_sentence else word) + punctuation
            text += "" if punctuation.endswith("\n") else separator
            begins_sentence = "." in punctuation
        return text
