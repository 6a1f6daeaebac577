"""Match clients to patterns using an inverted n-gram index instead of a cross join.

A *segment* of a pattern is a short run of positions that each allow only a few characters: literals
and small character classes. A client can only match if it contains one of the segment's
*expansions*. Each pattern is therefore indexed by the expansions of its most selective segment, and
each client probes the index with its own n-grams. A pattern without ``%`` is also indexed by its
length. Only the resulting candidate pairs are fully evaluated, with no false negatives. Every
pattern has the empty segment, and every client the empty n-gram.

A long string has many n-grams, so they are shuffled with its hash rather than the string itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    exists,
    explode,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from nightporter.functions.columns import evaluate_once
from nightporter.functions.patterns import choices, covers, is_broken, matcher
from nightporter.operators.joins import skew_join, repartition_for_fanout
from nightporter.sources.scratch import materialize

_MAX_SEGMENT_LENGTH = 12
_MAX_EXPANSIONS = 128
_ANY_LENGTH = -1


def _extract_ngrams(text_col: str, length: int) -> Column:
    return array_distinct(regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{length}}}))")))


def _expand_leading_segment(char_sets: Column) -> Column:
    """Return the expansions of the longest segment at the start of ``char_sets``."""

    def make_state(expansions: Column, can_extend: bool) -> Column:
        return struct(expansions.alias("spellings"), lit(can_extend).alias("goes_on"))

    def extend(acc: Column, chars: Column) -> Column:
        prefixes = acc["spellings"]
        within_limit = (array_size(prefixes) * array_size(chars)).between(
            1, _MAX_EXPANSIONS
        )
        extended = transform(
            prefixes, lambda prefix: transform(chars, lambda c: concat(prefix, c))
        )
        next_state = when(
            acc["goes_on"] & within_limit, make_state(flatten(extended), True)
        )
        return next_state.otherwise(make_state(prefixes, False))

    return aggregate(char_sets, make_state(array(lit("")), True), extend)["spellings"]


def _extract_segments(patterns: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one row per expansion (``fragment``) of each segment (``stretch``).

    Segments contained in the preceding segment are skipped.
    """

    def expand_at(_: Column, index: Column) -> Column:
        return _expand_leading_segment(
            F.slice("places", index + 1, _MAX_SEGMENT_LENGTH)
        )

    def extends_past_previous(expansions: Column, index: Column) -> Column:
        return (index == 0) | (
            F.length(expansions[0]) >= F.length(get("all", index - 1)[0])
        )

    length = when(exists("places", isnull), _ANY_LENGTH).otherwise(F.size("places"))
    segments = concat(F.filter("all", extends_past_previous), lit([[""]]))
    return (
        patterns.select(
            *scope, "digest", evaluate_once(places=choices("client_pattern"))
        )
        .select(
            *scope,
            "digest",
            evaluate_once(length=length, all=transform("places", expand_at)),
        )
        .select(
            *scope,
            "digest",
            "length",
            posexplode(segments).alias("stretch", "spellings"),
        )
        .select(
            *scope,
            "digest",
            "length",
            "stretch",
            explode("spellings").alias("fragment"),
        )
    )


def _build_pattern_index(patterns: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Index each pattern's ``digest`` by the expansions of its rarest segment (longest on ties)."""
    index_key = [*scope, "length", "fragment"]
    segment_key = [*scope, "digest", "stretch"]
    ngrams = materialize(
        _extract_segments(repartition_for_fanout(patterns, "digest"), scope)
    )
    frequencies = ngrams.groupBy(*index_key).agg(count("*").alias("sharers"))
    rank = struct(col("fragment") == "", "sharers", -F.length("fragment"), "stretch")
    ranked = (
        skew_join(ngrams, frequencies, index_key)
        .groupBy(*segment_key)
        .agg(F.max(rank).alias("rank"))
    )
    best_segments = ranked.groupBy(*scope, "digest").agg(
        F.min("rank")["stretch"].alias("stretch")
    )
    return materialize(
        ngrams.join(best_segments, segment_key, "left_semi").drop("stretch")
    )


def find_candidate_pairs(
    clients: DataFrame, patterns: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Pair each distinct ``client`` with every candidate ``client_pattern`` and its ``matcher``."""
    valid_patterns = patterns.select(*scope, "client_pattern").filter(
        ~is_broken("client_pattern")
    )
    valid_patterns = valid_patterns.distinct().withColumn(
        "digest", sha2("client_pattern", 256)
    )
    pattern_index = _build_pattern_index(valid_patterns, scope)
    ngram_sizes = [
        n for (n,) in pattern_index.select(F.length("fragment")).distinct().collect()
    ] or [0]

    clients = repartition_for_fanout(
        clients.select(*scope, "client").distinct(), *scope, "client"
    )
    # Hash collisions are harmless: they only produce extra candidate pairs.
    clients = clients.withColumn("client_hash", xxhash64("client"))
    length = explode(array(F.length("client"), lit(_ANY_LENGTH))).alias("length")
    ngram = explode(concat(*[_extract_ngrams("client", size) for size in ngram_sizes]))
    client_ngrams = (
        clients.select("*", length).withColumn("fragment", ngram).drop("client")
    )

    # Spark underestimates the size of the n-grams, so use joins that never broadcast them.
    index_key = [*scope, "length", "fragment"]
    matched_ngrams = skew_join(client_ngrams, pattern_index, index_key, "left_semi")
    candidates = (
        skew_join(matched_ngrams, pattern_index.hint("merge"), index_key)
        .drop("length", "fragment")
        .distinct()
    )
    matchers = valid_patterns.withColumn("matcher", matcher("client_pattern"))
    return skew_join(
        skew_join(candidates, matchers, [*scope, "digest"]),
        clients,
        [*scope, "client_hash"],
    )


def match_clients_to_patterns(
    clients: DataFrame, patterns: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct ``client`` and matching ``client_pattern``.

    Only rows with equal ``scope`` columns are paired. Both inputs are read twice.
    """
    matches = find_candidate_pairs(clients, patterns, scope).filter(
        covers("matcher", "client")
    )
    return matches.select(*scope, "client", "client_pattern")
