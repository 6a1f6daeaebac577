"""The manually maintained allow-list of administrators and the clients they may use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    upper,
    when,
    zeroifnull,
)

from nightporter.functions.patterns import (
    covers,
    is_broken,
    matcher,
    matches_everything,
)
from nightporter.operators.joins import skew_join
from nightporter.operators.pattern_join import match_clients_to_patterns
from nightporter.sources.scratch import materialize

# Up to this many entries per login, testing a row against each is cheaper than looking them up.
_SMALL_LIST_THRESHOLD = 32


def entries(known_admins: DataFrame) -> DataFrame:
    """Uppercase the allow-list to match parsed logins and clients. Whitespace is not trimmed."""
    return known_admins.select(
        upper("login").alias("login"),
        "personnel_id",
        upper("client_pattern").alias("client_pattern"),
    )


def with_is_listed(df: DataFrame, known_admins: DataFrame) -> DataFrame:
    """Add ``is_listed``: whether the row's login appears in any entry, even an incomplete one."""
    listed_logins = (
        entries(known_admins).select("login", lit(True).alias("is_listed")).distinct()
    )
    return skew_join(df, listed_logins, ["login"], "left").fillna({"is_listed": False})


def _join_by_pattern_scan(df: DataFrame, allow_list: DataFrame) -> DataFrame:
    allow_list = allow_list.withColumn("matcher", matcher("client_pattern"))
    return skew_join(
        df, allow_list, ["login"], "left", covers("matcher", "client")
    ).drop("matcher")


def _join_by_match_lookup(df: DataFrame, allow_list: DataFrame) -> DataFrame:
    pattern_matches = match_clients_to_patterns(df, allow_list, scope=["login"])
    matched_entries = skew_join(
        pattern_matches, allow_list, ["login", "client_pattern"]
    )
    return skew_join(df, matched_entries, ["login", "client"], "left")


def _join_matching_entries(df: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Left-join the allow-list entries that match each row's login and client.

    Logins with few entries use a full pattern scan; the rest use a match lookup.
    """
    allow_list = allow_list.filter("login IS NOT NULL AND client_pattern IS NOT NULL")
    hot_logins = (
        allow_list.groupBy("login").count().filter(col("count") > _SMALL_LIST_THRESHOLD)
    )
    if hot_logins.isEmpty():
        return _join_by_pattern_scan(df, allow_list)
    sides, hot_logins = (materialize(df), allow_list), materialize(hot_logins)
    scan_inputs = [
        skew_join(side, hot_logins, ["login"], "left_anti") for side in sides
    ]
    lookup_inputs = [
        skew_join(side, hot_logins, ["login"], "left_semi") for side in sides
    ]
    return _join_by_pattern_scan(*scan_inputs).unionByName(
        _join_by_match_lookup(*lookup_inputs)
    )


def attribute_to_personnel(
    df: DataFrame, known_admins: DataFrame, keep_pattern: bool = False
) -> DataFrame:
    """Add ``personnel_id``: one row per matching entry, or one row with null if none matches."""
    matched = _join_matching_entries(df, entries(known_admins))
    return matched if keep_pattern else matched.drop("client_pattern")


def _get_entries_with_personnel_id(known_admins: DataFrame) -> DataFrame:
    return entries(known_admins).filter(col("personnel_id").isNotNull())


def filter_unattributed(df: DataFrame, known_admins: DataFrame) -> DataFrame:
    """Return the rows that match no allow-list entry with a ``personnel_id``."""
    rules = (
        _get_entries_with_personnel_id(known_admins)
        .select("login", "client_pattern")
        .distinct()
    )
    matched = _join_matching_entries(df, rules)
    return matched.filter("client_pattern IS NULL").drop("client_pattern")


def review_entries(sessions: DataFrame, known_admins: DataFrame) -> DataFrame:
    """Return each distinct entry with its occurrence count, usage and validation status."""
    allow_list = entries(known_admins)
    rule_key = ["login", "client_pattern"]
    per_client = sessions.groupBy("login", "client").agg(
        count("*").alias("sessions"), F.max("finish_ts").alias("last_used")
    )
    usage = (
        _join_matching_entries(per_client, allow_list.select(*rule_key).distinct())
        .groupBy(*rule_key)
        .agg(F.sum("sessions").alias("sessions"), F.max("last_used").alias("last_used"))
    )
    is_complete = expr(
        "login <> '' AND client_pattern <> '' AND personnel_id IS NOT NULL"
    )
    status = (
        when(~is_complete.eqNullSafe(True), "incomplete")
        .when(is_broken("client_pattern"), "bad_pattern")
        .when(matches_everything("client_pattern"), "any_client")
        .when(col("sessions") == 0, "unused")
        .otherwise("used")
    )
    entry_counts = allow_list.groupBy(*allow_list.columns).agg(
        count("*").alias("copies")
    )
    entry_stats = skew_join(entry_counts, usage, rule_key, "left").fillna(
        {"sessions": 0}
    )
    return entry_stats.withColumn("status", status)


def with_client_owners(df: DataFrame, known_admins: DataFrame) -> DataFrame:
    """Add ownership columns based on the patterns that match ``client``, regardless of login.

    ``owners`` counts the people with a matching pattern; ``personnel_id`` is set if there is
    exactly one. ``df`` is read several times.
    """
    patterns = _get_entries_with_personnel_id(known_admins).filter(
        ~matches_everything("client_pattern")
    )
    patterns = patterns.drop("login").distinct()
    owners = (
        skew_join(match_clients_to_patterns(df, patterns), patterns, ["client_pattern"])
        .groupBy("client")
        .agg(
            count_distinct("personnel_id").alias("owners"),
            F.min("personnel_id").alias("owner"),
        )
    )
    return skew_join(df, owners, ["client"], "left").select(
        *df.columns,
        zeroifnull("owners").alias("owners"),
        when(col("owners") == 1, col("owner")).alias("personnel_id"),
    )


def client_owners(sessions: DataFrame, known_admins: DataFrame) -> DataFrame:
    """Aggregate unattributed sessions by client and add owners via :func:`with_client_owners`."""
    per_login = sessions.groupBy("login", "client").agg(count("*").alias("sessions"))
    clients = (
        filter_unattributed(per_login, known_admins)
        .groupBy("client")
        .agg(F.sum("sessions").alias("sessions"), count("*").alias("logins"))
    )
    return with_client_owners(materialize(clients), known_admins)
