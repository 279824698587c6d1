"""String and set similarity joins that avoid all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from orderloom.functions.sql import aliased_columns
from orderloom.operators.layout import get_shuffle_partitions, sieve
from orderloom.operators.ordered import with_preceding
from orderloom.sources.scratch import materialize, materialize_table

_SIGNATURE_COLUMNS = [f"word_{index}" for index in range(4)]
_OWNERS_PER_SALT = 1000


def find_one_edit_edges(rows: DataFrame) -> DataFrame:
    """Return edges connecting nodes in the same block whose texts are within edit distance 1.

    ``rows`` has ``node``, ``block`` and ``text``, which must not contain ``*``. Each text expands to
    patterns with a wildcard substituted or inserted at each position. Texts sharing a pattern all
    match, so linking each to the smallest node gives the same components as linking all pairs.
    """
    texts = materialize(
        rows.groupBy("block", "text").agg(*aliased_columns(target="min(node)"))
    )
    exact_edges = rows.join(texts, ["block", "text"]).selectExpr(
        "node AS source", "target"
    )
    candidates = _filter_candidates_by_half(texts)
    positions = candidates.selectExpr(
        "*", "explode(sequence(0, 2 * length(text))) AS place"
    )
    pattern_expr = "concat(block, left(text, place DIV 2), '*', substring(text, (place + 3) DIV 2))"
    patterns = positions.selectExpr(
        "target AS source", f"unhex(sha2({pattern_expr}, 256)) AS spelling"
    )
    # Texts sharing a pattern are distinct, so the alphabet size bounds each window partition.
    fuzzy_edges = patterns.selectExpr(
        "source", "min(source) OVER (PARTITION BY spelling) AS target"
    )
    return exact_edges.union(fuzzy_edges)


def _filter_candidates_by_half(texts: DataFrame) -> DataFrame:
    """Keep texts that may have a match: one edit leaves half of the shorter text unchanged."""
    hash_template = "xxhash64(block, shorter, '{side}', {side}(text, shorter DIV 2))"
    halves_expr = f"explode(array({hash_template.format(side='left')}, {hash_template.format(side='right')})) AS half"
    lengths = texts.selectExpr(
        "*", "explode(array(length(text) - 1, length(text))) AS shorter"
    )
    halves = lengths.selectExpr(*texts.columns, halves_expr)
    shared_halves = halves.groupBy("half").count().where("count > 1")
    return sieve(halves, shared_halves, "half").drop("half").distinct()


def find_similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_size: int
) -> DataFrame:
    """Return all owner pairs whose item sets meet ``min_jaccard``, which must be positive.

    ``members`` has ``owner`` and ``item``. The result has ``owner_a < owner_b``, the ``shared`` item
    count and ``jaccard``. Identical sets are deduplicated by a 128-bit digest before the search.
    """
    members = materialize(members.distinct())
    sets = _summarize_sets(members, min_size)
    distinct_sets = sets.where("owner = first")
    overlaps = (
        materialize(
            _candidates(_rank_items_by_rarity(members, distinct_sets), min_jaccard)
        )
        .join(members, "owner")
        .join(members.withColumnRenamed("owner", "other"), ["other", "item"])
        .groupBy("owner", "other", "sizes")
        .agg(*aliased_columns(shared="count(*)"))
        .where(_jaccard_predicate("shared", "sizes", min_jaccard))
        .union(
            distinct_sets.where("copies > 1").selectExpr(
                "owner", "owner", "2 * size", "size"
            )
        )
    )
    return _expand_duplicate_sets(overlaps, sets).selectExpr(
        "least(owner, other) AS owner_a",
        "greatest(owner, other) AS owner_b",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def _summarize_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's ``size``, bit signature, number of ``copies`` and their ``first`` owner."""
    bit_mask = "shiftleft(1L, pmod(hash(item), 64))"
    signature_exprs = {
        column: f"bit_xor(IF(pmod(xxhash64(item), {len(_SIGNATURE_COLUMNS)}) = {index}, {bit_mask}, 0))"
        for index, column in enumerate(_SIGNATURE_COLUMNS)
    }
    digest = (
        "struct(bit_xor(xxhash64(1, item)) AS high, bit_xor(xxhash64(2, item)) AS low)"
    )
    sets = members.groupBy("owner").agg(
        *aliased_columns(size="count(*)", digest=digest, **signature_exprs)
    )
    sets = materialize(sets.where(f"size >= {min_size}"))
    digest_groups = sets.groupBy("digest").agg(
        *aliased_columns(first="min(owner)", copies="count(*)")
    )
    return materialize_table(sets.join(digest_groups, "digest").drop("digest"))


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand representative pairs to all owners of identical sets, salting to mitigate skew."""
    salt_count = f"int(ceil(copies / {_OWNERS_PER_SALT}))"
    left_owners = sets.selectExpr("first AS one", "owner")
    salts = sets.where("owner = first").selectExpr(
        "first AS two", f"explode(sequence(0, {salt_count} - 1)) AS salt"
    )
    right_owners = sets.selectExpr(
        "first AS two", f"pmod(hash(owner), {salt_count}) AS salt", "owner AS other"
    )
    return (
        pairs.withColumnsRenamed({"owner": "one", "other": "two"})
        .join(salts, "two")
        .join(left_owners, "one")
        .repartition(get_shuffle_partitions(sets), "two", "salt")
        .join(right_owners, ["two", "salt"])
        .where("one != two OR owner < other")
    )


def _jaccard_predicate(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Build a SQL predicate testing whether two sets meet the Jaccard similarity threshold."""
    return f"{threshold.denominator} * ({overlap}) >= {threshold.numerator} * ({size_sum} - ({overlap}))"


def _rank_items_by_rarity(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Annotate shared items with their set's size, bit signature and ``remaining`` item count.

    Items are ordered by ascending frequency (``owners``). ``remaining`` includes the current item.
    """
    members = members.join(sets.select("owner", "size", *_SIGNATURE_COLUMNS), "owner")
    frequencies = materialize_table(
        members.groupBy("item").agg(*aliased_columns(owners="count(*)"))
    )
    with_frequency = members.join(frequencies, "item")
    ranked = with_preceding(
        with_frequency, ["owner"], ["owners", "item"], sums={"rarer": "1"}
    )
    return ranked.where("owners > 1").selectExpr("*", "size - rarer AS remaining")


def _candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of an ``owner`` and a larger ``other``, with no false negatives.

    Uses prefix filtering: similar sets must share one of their rarest items (Xiao et al.,
    "Efficient similarity joins for near duplicate detection", 2008), so frequent items generate no
    candidates. Each differing signature bit implies an item in only one of the sets, which prunes
    most remaining pairs.
    """
    salt_count = f"int(ceil(owners / {_OWNERS_PER_SALT}))"
    entry = f"struct(size, owner, remaining, {', '.join(_SIGNATURE_COLUMNS)})"
    prefixes = materialize(
        ranked.where(_jaccard_predicate("remaining", "size + remaining", threshold))
    )
    smaller = prefixes.where(
        _jaccard_predicate("remaining", "2 * size", threshold)
    ).selectExpr(
        "item", f"pmod(hash(owner), {salt_count}) AS salt", f"{entry} AS small"
    )
    larger = prefixes.selectExpr(
        "item", f"explode(sequence(0, {salt_count} - 1)) AS salt", f"{entry} AS large"
    )
    size_sum = "small.size + large.size"
    hamming_distance = " + ".join(
        f"bit_count(small.{column} ^ large.{column})" for column in _SIGNATURE_COLUMNS
    )
    max_overlap = f"least(small.remaining, large.remaining, ({size_sum} - ({hamming_distance})) DIV 2)"
    return (
        smaller.join(larger, ["item", "salt"])
        .where(
            f"{_jaccard_predicate(max_overlap, size_sum, threshold)} AND small < large"
        )
        .selectExpr("small.owner", "large.owner AS other", f"{size_sum} AS sizes")
        .distinct()
    )
