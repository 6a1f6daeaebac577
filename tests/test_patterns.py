"""Tests for client pattern matching against a backtracking reference implementation."""

import random

import pytest
from pyspark.sql.functions import explode, lit, rlike

from nightporter.functions import patterns as functions
from nightporter.functions.patterns import matcher, to_regex
from nightporter.operators.pattern_join import (
    match_clients_to_patterns,
    find_candidate_pairs,
)
from nightporter.sources.scratch import materialize
from tests.support import to_multiset, create_df, collect_rows


def in_set(char_class, char):
    if len(char_class) >= 3 and char_class[1] == "-":
        return char_class[0] <= char <= char_class[2] or in_set(char_class[3:], char)
    return bool(char_class) and (char_class[0] == char or in_set(char_class[1:], char))


def matches_pattern(pattern, text):
    if not pattern:
        return not text
    if pattern[0] == "%":
        return any(
            matches_pattern(pattern[1:], text[offset:])
            for offset in range(len(text) + 1)
        )
    if not text:
        return False
    if pattern[0] != "[":
        return pattern[0] in ("_", text[0]) and matches_pattern(pattern[1:], text[1:])
    body, closing_bracket, rest = pattern[1:].partition("]")
    char_class = body.removeprefix("^")
    is_member = in_set(char_class, text[0]) != body.startswith("^")
    return (
        bool(closing_bracket and char_class)
        and is_member
        and matches_pattern(rest, text[1:])
    )


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(3)
    characters = [*"AAABBC", *"\\-^]&.$(\r", "😀"]
    tokens = [*characters, *"%%%__[[[]]", "[^", "A-C", "C-A", "[AB]", "[^A]"]
    patterns = {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(2000)}
    clients = {
        "".join(rng.choices([*characters, *"%_["], k=rng.randint(0, 4)))
        for _ in range(200)
    }
    long_name = "WORKSTATION-NORTH-0042"
    return [*patterns, f"%{long_name[2:]}", f"{long_name[:-1]}3"], [*clients, long_name]


def test_regex_and_matcher_agree_with_reference_implementation(spark, samples):
    patterns, clients = samples
    patterns_df = create_df(
        spark, [(pattern,) for pattern in patterns], pattern="string"
    )
    regex_df = patterns_df.withColumn("regex", to_regex("pattern"))
    regex_df = regex_df.withColumn("client", explode(lit(clients)))
    expected = to_multiset(
        (p, c) for p in patterns for c in clients if matches_pattern(p, c)
    )
    assert len(expected) > 1000
    assert (
        collect_rows(regex_df.filter("client RLIKE regex"), "pattern", "client")
        == expected
    )
    matcher_df = materialize(patterns_df.withColumn("matcher", matcher("pattern")))
    matcher_df = matcher_df.withColumn("client", explode(lit(clients)))
    matches = matcher_df.filter(functions.covers("matcher", "client"))
    assert collect_rows(matches, "pattern", "client") == expected


def test_fragment_join_finds_all_matches(spark, samples):
    patterns, clients = samples
    matches = match_clients_to_patterns(
        create_df(
            spark, [(client,) for client in [*clients, *clients, None]], client="string"
        ),
        create_df(
            spark,
            [(pattern,) for pattern in [*patterns, "%", None]],
            client_pattern="string",
        ),
    )
    expected = {
        (c, p) for p in [*patterns, "%"] for c in clients if matches_pattern(p, c)
    }
    assert collect_rows(matches) == to_multiset(expected)


@pytest.mark.parametrize("size", [1000, 2000])
def test_candidate_pairs_are_pruned_by_character_class_and_length(spark, size):
    clients = [(f"PC-{n:04}",) for n in range(size)] + [
        ("X" * n,) for n in range(8, 58)
    ]
    patterns = [("PC-[{}a][{}][{}b][{}c-e]".format(*f"{n:04}"),) for n in range(size)]
    patterns += [("_" * n,) for n in range(8, 58)]
    dfs = create_df(spark, clients, client="string"), create_df(
        spark, patterns, client_pattern="string"
    )
    assert find_candidate_pairs(*dfs).count() == size + 50


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = create_df(
        spark, [("A" * 30_000, "%A" * 40 + "%B")], client="string", pattern="string"
    )
    assert collect_rows(df, rlike("client", to_regex("pattern"))) == to_multiset(
        [(False,)]
    )


def test_long_clients_and_patterns_match_without_truncation(spark):
    name = "".join(random.Random(4).choices("ABCDEFGH", k=30_000))
    matches = match_clients_to_patterns(
        create_df(spark, [(name,), (f"{name}X",)], client="string"),
        create_df(
            spark, [(name,), (f"%{name[9:]}_",), ("Z%",)], client_pattern="string"
        ),
    )
    assert collect_rows(matches) == to_multiset(
        [(name, name), (f"{name}X", f"%{name[9:]}_")]
    )
