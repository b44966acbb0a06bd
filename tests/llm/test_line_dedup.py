"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from tests.llm.odd_corpus import EDGE_CASE_TEXTS, SHARED_TEXT, LONG_TEXT, generate_text
from tests.support import assert_rows_equal
from tillroll.llm.line_dedup import remove_repeated_lines


def within(a: str, b: str, n_edits: int) -> bool:
    prefix_len = next(
        (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and n_edits):
        return max(len(a), len(b)) <= n_edits
    return any(
        within(*rest, n_edits - 1) for rest in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def expected_rows(
    texts: dict[int, str], max_edits: int, min_length: int
) -> list[tuple]:
    rows, seen = [], []
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            edit_limits = (
                max_edits * (min(len(line), len(other)) >= min_length) for other in seen
            )
            if line.strip() and any(map(within, [line] * len(seen), seen, edit_limits)):
                removed.append(line_no)
            seen.append(line)
        retained_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        rows.append((doc_id, "\n".join(retained_lines), len(lines), removed))
    return rows


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_only_lines_within_edit_distance_of_earlier_line(corpus, max_edits):
    rng = random.Random(max_edits)
    originals = ["".join(rng.choices("abé😀", k=rng.randint(1, 40))) for _ in range(90)]

    def make_variant() -> str:
        line = rng.choice(originals)
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(line), rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", "a", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    texts = [
        "\n".join(make_variant() for _ in range(rng.randint(1, 12))) for _ in range(70)
    ]
    result = remove_repeated_lines(corpus(texts), max_edits, min_fuzzy_length=4)
    assert_rows_equal(result, expected_rows(dict(enumerate(texts)), max_edits, 4))


def test_removed_line_still_matches_later_near_duplicates(corpus):
    texts = [
        "page 10 of 99\n\npage 11 of 99",
        "\npage 21 of 99\npage 32 of 99\nno\nso\nno",
    ]
    assert_rows_equal(
        remove_repeated_lines(corpus(texts)),
        [(0, "page 10 of 99\n", 3, [2]), (1, "\npage 32 of 99\nno\nso", 6, [1, 5])],
    )


def test_detects_single_edit_anywhere_in_long_line(corpus):
    line = generate_text(3, 15_000)
    texts = [
        line,
        line[:-1],
        "#" + line[1:],
        line[:70_001] + "#" + line[70_001:],
        f"#{line}#",
    ]
    result = remove_repeated_lines(corpus(texts)).select("doc_id", "removed_lines")
    assert_rows_equal(result, [(0, []), (1, [0]), (2, [0]), (3, [0]), (4, [])])


def test_keeps_only_first_line_for_skewed_variant_key(corpus):
    texts = [
        f"copyright {chr(0x4E00 + i % 3000)} all rights reserved" for i in range(9000)
    ]
    assert_rows_equal(
        remove_repeated_lines(corpus(texts)).filter("text != ''"),
        [(0, texts[0], 1, [])],
    )


def test_handles_edge_case_documents(odd_docs):
    expected = EDGE_CASE_TEXTS | {
        4: "",
        2**63 - 1: LONG_TEXT.removesuffix(f"\n{SHARED_TEXT}"),
    }
    assert_rows_equal(
        remove_repeated_lines(odd_docs).select("doc_id", "text"), expected.items()
    )
    assert remove_repeated_lines(odd_docs.limit(0)).isEmpty()
