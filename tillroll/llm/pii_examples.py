"""Generate synthetic training examples for a corpus without PII annotations.

Synthetic identifiers and similar-looking non-PII values (hard negatives) are inserted between
words from the corpus. No value comes from real personal data: all are randomly generated from the
formats below.
"""

import random
import string
from collections.abc import Sequence

from tillroll.llm.pii_candidates import CUE_WORDS, PII_KINDS, Span

# Placeholders: # = digit, % = non-zero digit, ~ = hex digit, & = name, ^ = top-level domain.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "&@&.^",
        "&.&##@&.&.^",
        "&é&@&.^",
        "&@&ü&.^",
        "& @ &.^",
        "& [at] & [dot] ^",
        "&(at)&.^",
        "&.&[at]&[dot]^",
        "& at & dot ^",
        "& dot & at & dot ^",
        "&## (at) & (dot) ^",
    ),
    "ip": (
        "1##.%#.#.%#",
        "%#.1##.%#.1##",
        "2~~~:~~~:~~~~:~:~~~~:~~~:~~~~:~~~~",
        "2~~~:~~~::~~:~~~~",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2~~~:~~~::~",
    ),
    # Most of these fail the Luhn check, as a card number with a typo would.
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+% (###) ###-####",
        "+%# ## #### ####",
        "+%# % ## ## ## ##",
        "+%##########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
        "0%## #######",
        "00%# ### #######",
    ),
}
# These count as PII only when preceded by a matching cue word.
CONTEXT_DEPENDENT_FORMATS = {
    "card": ("%##############", "%############", "%##################"),
    "phone": ("%#########", "%##-####", "%## ### ###", "0%#########", "%## ### ####"),
}
NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-0%-2# 1#:2#:3#",
    "19##-20##",
    "978-#-###-#####-#",
    "%.##.9##.####",
    "% ### ###",
    "%## ### ###",
    "%#.###.###",
    "%.##########",
    "%#.######",
    "%######",
    "%#########",
    "%############",
    "%##################",
    "% % %# % %# %# % % %#",
    "19## 19## 20##",
    "~~:~~:~~:~~:~~:~~",
    "~" * 40,
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "%####-####",
    "%##-####",
    "& at &.^",
    "& at &.&",
    "& @ %.##",
    "&_%#########",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "info")

Example = tuple[str, list[Span]]


def generate_synthetic_examples(
    words: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate short texts from ``words`` and one or two synthetic values, with their PII spans."""
    rng = random.Random(seed)
    words = words or [_random_name(rng) for _ in range(100)]
    examples = []
    for _ in range(n_examples):
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 2))):
            kind, cue, value = _random_value(rng)
            text += (
                "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(6)))
                + cue
            )
            if kind in PII_KINDS:
                spans.append(
                    Span(len(text), PII_KINDS.index(kind), len(text) + len(value))
                )
            text += value + rng.choice((" ", " ", " ", ". ", ", ", "!! ", ") "))
        examples.append(
            (text + rng.choice(words) if rng.random() < 0.8 else text.rstrip(), spans)
        )
    return examples


def _random_value(rng: random.Random) -> tuple[str, str, str]:
    """Return a random ``(kind, cue, value)``. The cue precedes the value and may be empty."""
    kind = rng.choice((*PII_KINDS, "phone", "other", "other", "other", "other"))
    has_cue = rng.random() < 0.4
    if kind == "other":
        formats = NON_PII_FORMATS + UNAMBIGUOUS_FORMATS["card"] * has_cue
    else:
        formats = (
            UNAMBIGUOUS_FORMATS[kind]
            + CONTEXT_DEPENDENT_FORMATS.get(kind, ()) * has_cue
        )
    cue = rng.choice(CUE_WORDS[kind].split()) + rng.choice((" ", ": ", " is ", " no. "))
    return (
        kind,
        cue * has_cue,
        "".join(_fill_placeholder(char, rng) for char in rng.choice(formats)),
    )


def _fill_placeholder(char: str, rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "%": string.digits[1:],
        "~": string.hexdigits[:16],
        "^": TOP_LEVEL_DOMAINS,
    }
    return _random_name(rng) if char == "&" else rng.choice(choices.get(char, char))


def _random_name(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
