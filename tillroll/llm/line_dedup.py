"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

A *variant* of a line has ``max_edits`` wildcards, each masking zero or one character. Its join key
hashes the remaining text and the wildcard positions. Two lines are within the maximum edit distance
if and only if they share a variant, so all lines with the same key match each other, and each only
needs to be compared with the first occurrence.

A line has about twice as many variants per edit as it has characters, and nearly all of them match
nothing. Wildcards therefore start wide, masking a whole segment of the line, and are narrowed to
single characters only where another line has the same wide variant. This causes no false negatives,
because lines that agree outside narrow wildcards also agree outside wider ones.

Everything here runs in the JVM, using built-in DataFrame functions.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    ifnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    nullif,
    posexplode,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.corpus import documents, apply_text_edits
from tillroll.operators.joins import prepare_skew_join
from tillroll.sources.scratch import checkpoint_to_parquet

LINE_KEY = ["doc_id", "line_no"]
# Lines are treated as equal if their SHA-256 digests share a prefix of this many bytes.
DIGEST_BYTES = 16
# Each key needs a pass over its line, so limit each wildcard split to about this many parts.
MAX_PARTS = 64


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 10
) -> DataFrame:
    """Deduplicate lines across the corpus, returning ``doc_id, text, n_lines, removed_lines``.

    Lines are split on line feeds and numbered from 0. A line is removed if any earlier input line,
    ordered by ``doc_id`` and then line number, is within Levenshtein distance ``max_edits``. Lines
    shorter than ``min_fuzzy_length`` must match exactly, and blank lines are always kept. A null or
    empty text counts as one blank line. Long texts are not truncated. Documents are deduplicated by
    ``doc_id``, keeping the greatest text, and null IDs are dropped. Other columns are ignored, and
    empty input returns no rows.
    """
    docs = documents(docs)
    joined = docs.join(
        _find_repeated_lines(docs, max_edits, min_fuzzy_length), "doc_id", "left"
    ).select(
        "doc_id",
        split("text", "\n").alias("lines"),
        ifnull("removed_lines", array()).alias("removed_lines"),
    )
    text = _join_retained_lines(col("lines")).alias("text")
    return joined.select(
        "doc_id", text, size("lines").alias("n_lines"), "removed_lines"
    )


def without_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 10
) -> DataFrame:
    """Deduplicate lines as ``remove_repeated_lines`` does, preserving all input columns.

    Documents that become blank are dropped. Those that were already null or blank are unchanged.
    """
    edits = _find_repeated_lines(documents(docs), max_edits, min_fuzzy_length)
    return apply_text_edits(
        docs, edits, transform(array(split("text", "\n")), _join_retained_lines)[0]
    )


def _find_repeated_lines(
    docs: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Return ``doc_id, removed_lines`` for the documents that contain duplicate lines."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(col("line").rlike(r"\S"))
    is_fuzzy = lit(max_edits > 0) & (col("length") >= min_fuzzy_length)
    wide_keys = array(
        [_variant_key(wildcards) for wildcards in _initial_variants(max_edits)]
    )
    digest = substring(unhex(sha2("line", 256)), 1, DIGEST_BYTES)
    digests = lines.withColumn("length", length("line")).select(
        *LINE_KEY, digest.alias("key"), when(is_fuzzy, wide_keys).alias("wide_keys")
    )
    digests = checkpoint_to_parquet(digests, "line-digests")

    # Find exact duplicates first, by whole-line digest, so the fuzzy search sees each line once.
    duplicates = checkpoint_to_parquet(
        _match_to_first_occurrence(digests).select(LINE_KEY), "copied-lines"
    )
    if max_edits:
        distinct_lines = checkpoint_to_parquet(
            digests.drop("key").join(duplicates, LINE_KEY, "anti"), "distinct-lines"
        )
        duplicates = duplicates.union(
            checkpoint_to_parquet(
                _find_near_duplicates(lines, distinct_lines, max_edits), "near-lines"
            )
        )
    line_numbers = sort_array(collect_list("line_no"))
    return duplicates.groupBy("doc_id").agg(line_numbers.alias("removed_lines"))


def _find_near_duplicates(
    lines: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``doc_id, line_no`` for the distinct lines within ``max_edits`` of an earlier line."""
    wide_variants = _filter_shared_variants(
        distinct_lines.select(*LINE_KEY, posexplode("wide_keys").alias("number", "key"))
    )
    variant_ids = wide_variants.groupBy(LINE_KEY).agg(
        collect_list("number").alias("numbers")
    )
    all_variants = array(
        [array(wildcards) for wildcards in _initial_variants(max_edits)]
    )
    variants = transform("numbers", lambda variant_id: all_variants[variant_id]).alias(
        "variants"
    )
    candidates = lines.join(variant_ids, LINE_KEY).withColumn("length", length("line"))
    candidates = checkpoint_to_parquet(
        candidates.select(*LINE_KEY, "line", variants), "suspect-lines"
    )

    (max_length,) = candidates.agg(F.max(length("line"))).first()
    for n_steps in range(math.ceil(math.log(max_length or 1, MAX_PARTS)), 1, -1):
        narrowed = _filter_shared_variants(
            _narrow_wildcards(candidates, max_edits, n_steps)
        )
        by_line = narrowed.groupBy(LINE_KEY).agg(
            collect_list("holes").alias("variants")
        )
        candidates = checkpoint_to_parquet(
            candidates.drop("variants").join(by_line, LINE_KEY), "suspect-lines"
        )
    matches = _match_to_first_occurrence(
        _narrow_wildcards(candidates, max_edits, n_steps=1)
    )
    return _verify_matches(matches, candidates, max_edits)


def _make_wildcard(start: Column, end: Column, is_gap: Column) -> Column:
    """Build a range of alignment positions with one edit. A gap is a position with no character."""
    return struct(
        start.cast("int").alias("start"),
        end.cast("int").alias("end"),
        is_gap.alias("gap"),
    )


def _initial_variants(n_wildcards: int) -> list[list[Column]]:
    """Enumerate all gap choices, each wildcard spanning one of ``n_wildcards + 1`` line parts."""
    n_parts, variants = n_wildcards + 1, []
    for gaps in product((0, 1), repeat=n_wildcards):
        n_positions = col("length").cast("long") + sum(gaps)
        bounds = [n_positions * part / n_parts for part in range(n_parts + 1)]
        variants += [
            [
                _make_wildcard(bounds[part], bounds[part + 1], lit(gap))
                for part, gap in zip(parts, gaps)
            ]
            for parts in combinations_with_replacement(range(n_parts), n_wildcards)
        ]
    return variants


def _narrow_wildcards(lines: DataFrame, n_wildcards: int, n_steps: int) -> DataFrame:
    """Enumerate combinations of wildcard subranges, sized to reach width 1 in ``n_steps`` steps."""
    df = lines.withColumn("wide", explode("variants"))
    wildcards = [col(f"hole_{i}") for i in range(n_wildcards)]
    for i, wildcard in enumerate(wildcards):
        parent, start = col("wide")[i], col("start")
        width = nullif(parent.end - parent.start, lit(0))
        step = ceil(width ** (1 - 1 / n_steps)).cast("int")
        df = df.withColumn(
            "start", explode(sequence(parent.start, parent.end - 1, step))
        )
        df = df.withColumn(
            f"hole_{i}",
            _make_wildcard(start, least(start + step, parent.end), parent.gap),
        )
        if i:
            df = df.filter(wildcards[i - 1].start + 1 < wildcard.end)
    return df.select(
        *LINE_KEY, array(wildcards).alias("holes"), _variant_key(wildcards).alias("key")
    )


def _variant_key(wildcards: list[Column]) -> Column:
    """Hash the wildcard positions and the unmasked text into a join key."""
    parts, position, n_gaps = [], lit(0), lit(0)
    for wildcard in wildcards:
        segment = substring("line", position - n_gaps + 1, wildcard.start - position)
        parts += [segment, wildcard.start, wildcard.end]
        position = wildcard.end
        n_gaps = n_gaps + wildcard.gap
    return xxhash64(*parts, substr("line", position - n_gaps + 1))


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep the variants whose key is shared by more than one line."""
    is_shared = (F.min("doc_id") != F.max("doc_id")) | (
        F.min("line_no") != F.max("line_no")
    )
    keys = (
        variants.groupBy("key")
        .agg(is_shared.alias("differ"))
        .filter("differ")
        .select("key")
    )
    return variants.join(prepare_skew_join(keys), "key", "semi")


def _match_to_first_occurrence(df: DataFrame) -> DataFrame:
    """Return the rows after each key's first occurrence, with its ``LINE_KEY`` as ``earlier``."""
    line_id = struct(*LINE_KEY)
    groups = df.groupBy("key").agg(
        F.min(line_id).alias("earlier"), count("*").alias("n_rows")
    )
    first_occurrences = groups.filter("n_rows > 1").drop("n_rows")
    return df.join(prepare_skew_join(first_occurrences), "key").filter(
        col("earlier") < line_id
    )


def _verify_matches(matches: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``doc_id, line_no`` for matches confirmed on the text, to rule out hash collisions."""
    pairs = matches.groupBy(*LINE_KEY, "earlier").agg(F.min("holes").alias("holes"))
    earlier_lines = lines.select(
        struct(*LINE_KEY).alias("earlier"), col("line").alias("other")
    )
    pairs = pairs.join(lines.select(*LINE_KEY, "line"), LINE_KEY).join(
        earlier_lines, "earlier"
    )

    # A common prefix and suffix add no edit distance, so strip them to keep long lines cheap.
    n_gaps = aggregate("holes.gap", lit(0), lambda acc, gap: acc + gap)
    prefix_len = col("holes")[0].start
    suffix_len = length("line") + n_gaps - element_at("holes", -1).end
    affixes = [
        struct(left(c, prefix_len), right(c, suffix_len)) for c in ("line", "other")
    ]
    middles = [
        substring(c, prefix_len + 1, length(c) - prefix_len - suffix_len)
        for c in ("line", "other")
    ]
    is_match = (affixes[0] == affixes[1]) & (levenshtein(*middles, max_edits) >= 0)
    return pairs.filter(is_match).select(LINE_KEY).distinct()


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    return array_join(transform(retained_indices, lambda line_no: lines[line_no]), "\n")
