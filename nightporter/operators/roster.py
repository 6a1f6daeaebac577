"""Build the roster of logins known not to be sysadmin. All other logins are alert candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rtrim, upper

from nightporter.operators.joins import skew_join

# Principal types that cannot log in: certificates, roles and groups.
CERTIFICATE, ROLE, GROUP = "C", "R", "G"

ACCOUNT_KEY = ("instance", "login")
GROUP_KEY = ("instance", "group_name")


def is_login() -> Column:
    return ~col("principal_type").isin(CERTIFICATE, ROLE, GROUP)


def logins(principals: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the upper-cased ``instance`` and ``login`` of principals that can log in."""
    return principals.filter(is_login()).select(
        upper("server_name").alias("instance"),
        upper("principal_name").alias("login"),
        *extra_columns,
    )


def get_groups(principals: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the upper-cased ``instance`` and ``group_name`` of group principals."""
    return principals.filter(col("principal_type") == GROUP).select(
        upper("server_name").alias("instance"),
        upper("principal_name").alias("group_name"),
        *extra_columns,
    )


def get_memberships(members: DataFrame) -> DataFrame:
    """Return the upper-cased ``instance``, ``group_name`` and ``login`` of resolved members."""
    return members.filter(col("account_name").isNotNull()).select(
        upper("server_name").alias("instance"),
        upper("permission_path").alias("group_name"),
        upper("account_name").alias("login"),
    )


def filter_non_admins(principals: DataFrame) -> DataFrame:
    """Keep principals known not to be sysadmin; those with a null flag are excluded."""
    return principals.filter(col("is_sysadmin") == 0)


def filter_unprivileged_members(members: DataFrame) -> DataFrame:
    """Keep members whose privilege is null or not ``admin``, ignoring trailing spaces."""
    return members.filter(~rtrim("privilege").eqNullSafe("admin"))


def get_non_admin_members(principals: DataFrame, members: DataFrame) -> DataFrame:
    """Return unprivileged direct members of non-admin groups, one row per membership record."""
    memberships = get_memberships(filter_unprivileged_members(members))
    return skew_join(
        memberships,
        get_groups(filter_non_admins(principals)).distinct(),
        GROUP_KEY,
        "left_semi",
    )


def build_non_admin_roster(principals: DataFrame, members: DataFrame) -> DataFrame:
    """Return each distinct ``instance`` and ``login`` that is non-admin directly or via a group."""
    group_members = get_non_admin_members(principals, members).select(*ACCOUNT_KEY)
    return logins(filter_non_admins(principals)).unionByName(group_members).distinct()


def exclude_roster_accounts(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Drop rows whose login is on the roster for their instance."""
    return skew_join(df, roster, ACCOUNT_KEY, "left_anti")
