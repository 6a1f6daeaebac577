"""Queries on instances and their principals: non-admin rosters, sysadmin rights and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightporter.functions.names import canonical_name, connection_name
from nightporter.jobs.principal_catalog import PrincipalCatalog, write_history
from nightporter.operators import catalog, rights, roster
from nightporter.operators.events import EVENT_COLUMNS
from nightporter.operators.instalments import split_by_time
from nightporter.plans.detection import Detection
from nightporter.settings import DEFAULT_SETTINGS, Settings
from nightporter.sources.inputs import Inputs
from nightporter.sources.scratch import new_scratch_path


def _read_principals_and_table(
    table_name: str, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    return inputs.read("server_principals"), inputs.read(table_name)


def canonical_instance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each instance's connection name, its canonical name and whether they match."""
    names = (
        Inputs(spark, data_dir)
        .read("server_instances")
        .select(
            "server_name",
            connection_name("machine_name", "domain_name", "instance_name", "tcp_port"),
            canonical_name("server_name", settings.domain, settings.port),
        )
    )
    names = names.toDF("server_name", "connection_name", "canonical_name")
    return names.withColumn("agrees", col("connection_name") == col("canonical_name"))


def regular_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose own principal is known not to be sysadmin."""
    principals = Inputs(spark, data_dir).read("server_principals")
    return roster.logins(roster.filter_non_admins(principals)).distinct()


def non_admin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups known not to be sysadmin, per instance."""
    principals = Inputs(spark, data_dir).read("server_principals")
    return roster.get_groups(roster.filter_non_admins(principals)).distinct()


def group_member_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-admin group memberships that add logins to the roster."""
    tables = _read_principals_and_table("group_members", Inputs(spark, data_dir))
    return roster.get_non_admin_members(*tables).distinct()


def non_admin_roster(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the known non-sysadmin logins per instance, with the instance's canonical name."""
    return Detection.over(spark, data_dir, settings).named_roster()


def nested_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each group principal, resolving nested groups to any depth."""
    members = rights.resolve_nested_members(
        *_read_principals_and_table("group_members", Inputs(spark, data_dir))
    )
    return members.withColumnRenamed("login", "member_name")


def candidate_effective_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each candidate account is sysadmin, including through nested groups."""
    detection = Detection.over(spark, data_dir)
    tables = _read_principals_and_table("group_members", detection.inputs)
    return rights.compute_effective_rights(detection.distinct_candidates(), *tables)


def sysadmin_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sysadmins per instance and flag any unlisted, dormant or on the non-admin roster."""
    detection = Detection.over(spark, data_dir)
    tables = _read_principals_and_table("group_members", detection.inputs)
    known_admins = detection.inputs.read("known_admins")
    return rights.build_access_review(
        detection.distinct_logins(), *tables, known_admins
    )


def principal_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the central catalog after merging all changes in two batches, the older one last."""
    principals, changes = _read_principals_and_table(
        "principal_changes", Inputs(spark, data_dir)
    )
    principal_catalog = PrincipalCatalog(spark, new_scratch_path(spark))
    principal_catalog.load(principals)
    for batch in reversed(split_by_time(changes, "changed_at", 2)):
        principal_catalog.apply(batch)
    return principal_catalog.read()


def principal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each principal's name, type and sysadmin flag."""
    return write_history(Inputs(spark, data_dir), new_scratch_path(spark)).read()


def login_rights_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful login with its own principal's sysadmin flag as of login time."""
    detection = Detection.over(spark, data_dir)
    history = catalog.history(
        *_read_principals_and_table("principal_changes", detection.inputs)
    )
    return rights.with_rights_at_login(detection.distinct_logins(), history)


def temporary_sysadmin_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sysadmin grants revoked within a day, and the logins made while they were active."""
    detection = Detection.over(spark, data_dir)
    sysadmin_periods = catalog.build_sysadmin_periods(
        *_read_principals_and_table("principal_changes", detection.inputs)
    )
    return rights.find_temporary_grants(detection.logins(), sysadmin_periods)


def sysadmin_grantors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sysadmin grant's likely grantor: the last possible sysadmin to log in before it.

    Possible sysadmins are determined from the catalog as of login time, with no lookback limit.
    """
    detection = Detection.over(spark, data_dir)
    read = detection.inputs.read
    principals, changes = _read_principals_and_table(
        "principal_changes", detection.inputs
    )
    logins = detection.without_services(detection.logins()).select(
        *EVENT_COLUMNS, "time_created"
    )
    history = catalog.history(principals, changes)
    candidates = rights.exclude_roster_accounts_as_of(
        logins, "time_created", history, read("group_members")
    )
    grants = rights.find_likely_grantors(
        candidates, catalog.build_sysadmin_periods(principals, changes)
    )
    return rights.with_traced_author(grants, changes, read("change_authors"))


def roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that catalog changes added to or removed from the roster, with traffic."""
    detection = Detection.over(spark, data_dir)
    principals, members = _read_principals_and_table("group_members", detection.inputs)
    current_catalog = catalog.build_current_catalog(
        principals, detection.inputs.read("principal_changes")
    )
    rosters = (
        roster.build_non_admin_roster(snapshot, members)
        for snapshot in (principals, current_catalog)
    )
    return rights.roster_drift(detection.distinct_logins(), *rosters)
