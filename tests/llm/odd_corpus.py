"""Edge-case documents and a synthetic text generator for tests."""

import random

from hypothesis import settings

deterministic_settings = settings(deadline=None, database=None, derandomize=True)

SYLLABLES = {
    "north": ["ka", "lo", "mik", "su", "ren", "tä", "ö"],
    "south": ["bre", "zi", "ção", "da", "pu", "que", "ñe"],
    "east": ["жи", "ва", "ро", "ст", "ны", "ку", "ля"],
}


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


SHARED_TEXT = generate_text(1, 40)
LONG_TEXT = f"{generate_text(2, 40_000)}\n{SHARED_TEXT}"

EDGE_CASE_ROWS = [
    (-(2**63), SHARED_TEXT),
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, SHARED_TEXT),
    (4, SHARED_TEXT),
    (5, "a lesser text"),
    (5, "the greatest text"),
    (5, None),
    (None, "a text without an id"),
    (None, None),
    (6, "\0 😀 É ß  12"),
    (7, "ab" * 400),
    (2**63 - 1, LONG_TEXT),
]
# Expected text per ID once the operators drop null IDs, treat null text as empty and deduplicate.
EDGE_CASE_TEXTS = {
    doc_id: max(text or "" for other_id, text in EDGE_CASE_ROWS if other_id == doc_id)
    for doc_id, _ in EDGE_CASE_ROWS
    if doc_id is not None
}
CONFLICTING_COLUMNS = (
    """score label weight line line_no key count fingerprint component_id shard start
    end spans items row ids piece removed n_words held_out a.b""".split()
)
