"""Wildcard matching for client patterns in the allow-list.

``%`` matches zero or more characters, ``_`` any single character, ``[AB]`` or ``[A-C]`` one
character in a set, and ``[^AB]`` one not in the set. A bracket expression ends at the next ``]``.
There is no escape character. Spark's ``LIKE`` doesn't support brackets and always has an escape
character, so patterns are translated to regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    char,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from nightporter.functions.columns import ColumnOrName, as_column, reusable

_BRACKET_PATTERN = r"\[[^\]]*\]"


def _tokenize_pattern(pattern: ColumnOrName) -> Column:
    """Split a pattern into brackets, wildcards and literals. An unclosed bracket yields ``[``."""
    return regexp_extract_all(pattern, lit(rf"{_BRACKET_PATTERN}|%+|[_\[]|[^%_\[]+"), 0)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _parse_bracket_items(bracket: Column) -> Column:
    """Extract the single characters and ranges from a bracket expression."""
    body = regexp_extract(bracket, r"(?s)\[\^?(.*)\]", 1)
    return regexp_extract_all(body, lit("(?s).-.|."), 0)


def _bracket_to_regex(bracket: Column) -> Column:
    """Convert a bracket expression to a regex, treating reversed ranges as empty."""

    def to_range(item: Column) -> Column:
        low = substring(item, 1, 1)
        high = substring(item, -1, 1)
        return when(
            low <= high, concat(_escape_regex(low), lit("-"), _escape_regex(high))
        )

    ranges = array_join(transform(_parse_bracket_items(bracket), to_range), "")
    char_class = when(ranges == "", "(?!)").otherwise(
        concat(lit("["), ranges, lit("]"))
    )
    lookahead = when(bracket.startswith("[^"), "(?!").otherwise("(?=")
    return concat(lookahead, char_class, lit(")."))


@reusable
def is_broken(pattern: ColumnOrName) -> Column:
    """Check for an unclosed or empty bracket. Such a pattern is malformed and matches nothing."""
    return arrays_overlap(_tokenize_pattern(pattern), lit(["[", "[]", "[^]"]))


def matches_everything(pattern: ColumnOrName) -> Column:
    return as_column(pattern).rlike(r"\A%+\z")


@reusable
def to_regex(pattern: ColumnOrName) -> Column:
    """Convert a pattern to a fully anchored regex, or null if the pattern is malformed.

    A segment between two ``%`` wildcards has a fixed length, so matching its first occurrence is
    sufficient. Each segment becomes an atomic group, which prevents exponential backtracking.
    """

    def token_to_regex(token: Column) -> Column:
        return (
            when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .when(token.startswith("["), _bracket_to_regex(token))
            .otherwise(_escape_regex(token))
        )

    body = array_join(transform(_tokenize_pattern(pattern), token_to_regex), "")
    return when(~is_broken(pattern), concat(lit(r"(?s)\A(?>"), body, lit(r"\z)")))


@reusable
def choices(pattern: ColumnOrName) -> Column:
    """Return the allowed characters at each position of the pattern.

    An entry is null for ``%``, and empty if there are too many to enumerate (e.g. ``_``, ``[^A]``).
    """

    def expand_range(item: Column) -> Column:
        low = F.ascii(item)
        high = F.ascii(substring(item, -1, 1))
        range_chars = transform(sequence(low, high), lambda code: char(code))
        single_char = array(substring(item, 1, 1))
        return when(low == high, single_char).when(high.between(low, 127), range_chars)

    def get_allowed_chars(token: Column) -> Column:
        empty_array = array().cast("array<string>")
        bracket_chars = array_distinct(
            flatten(transform(_parse_bracket_items(token), expand_range))
        )
        return (
            when(token == "%", None)
            .when((token == "_") | token.startswith("[^"), empty_array)
            .when(token.startswith("["), coalesce(bracket_chars, empty_array))
            .otherwise(array(token))
        )

    return transform(
        regexp_extract_all(pattern, lit(f"(?s){_BRACKET_PATTERN}|."), 0),
        get_allowed_chars,
    )


@reusable
def matcher(pattern: ColumnOrName) -> Column:
    """Preprocess a pattern into the struct used by :func:`covers`.

    Spark recompiles a regex read from a column on every evaluation. Most patterns don't need one
    because they are a literal, ``prefix%suffix`` or ``%infix%``. For the rest, the literal prefix
    and suffix filter out most clients before the regex runs.
    """
    pattern = as_column(pattern)
    literal_regex = r"[^%_\[]*+"
    tokens = _tokenize_pattern(pattern)

    def literal_or_empty(token: Column) -> Column:
        return when(~token.rlike(r"\A[%_\[]"), token).otherwise("")

    is_simple = pattern.rlike(
        rf"\A(?:{literal_regex}%*+{literal_regex}|%++{literal_regex}%++)\z"
    )
    return struct(
        literal_or_empty(get(tokens, 0)).alias("prefix"),
        literal_or_empty(try_element_at(tokens, lit(-1))).alias("suffix"),
        regexp_extract(pattern, rf"\A%++({literal_regex})", 1).alias("infix"),
        when(is_simple, length(replace(pattern, lit("%")))).alias("least_length"),
        pattern.contains("%").alias("may_be_longer"),
        when(~is_simple, to_regex(pattern)).alias("regex"),
    )


@reusable
def covers(matcher_col: ColumnOrName, text: ColumnOrName) -> Column:
    """Check whether a :func:`matcher` matches the entire text. Malformed patterns never match."""
    parts = as_column(matcher_col)
    text = as_column(text)
    extra_length = length(text) - parts["least_length"]
    length_matches = (extra_length == 0) | (extra_length > 0) & parts["may_be_longer"]
    affixes_match = text.startswith(parts["prefix"]) & text.endswith(parts["suffix"])
    is_full_match = when(extra_length.isNull(), rlike(text, parts["regex"])).otherwise(
        length_matches
    )
    return when(affixes_match & text.contains(parts["infix"]), is_full_match).otherwise(
        False
    )
