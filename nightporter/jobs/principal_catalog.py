"""Central copy of every instance's principal catalog, and its change history."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.operators import catalog
from nightporter.sources.inputs import Inputs
from nightporter.sources.schemas import INPUT_SCHEMAS
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import DEFAULT_BUCKETS, TableLayout, Partitioning, Table

_VERSION_SCHEMA = INPUT_SCHEMAS["server_principals"] | {
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
    "is_dropped": "boolean",
}
PRINCIPAL_HISTORY_LAYOUT = TableLayout(
    {
        "server_name": "string",
        "principal_id": "bigint",
        "version_no": "int",
        "principal_name": "string",
        "principal_type": "string",
        "is_sysadmin": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    Partitioning("is_current", "valid_to IS NULL"),
    sort_by=(*catalog.PRINCIPAL_KEY, "version_no"),
)


class PrincipalCatalog:
    """Stores each principal's latest version, tolerating out-of-order and duplicate changes.

    A merge rewrites only the buckets in which a principal actually changes. Set ``buckets`` to
    several times the number of changes in a typical merge; it is fixed once the table is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        partitioning = Partitioning.by_hash(*catalog.PRINCIPAL_KEY, buckets=buckets)
        self.table = Table(
            spark,
            path,
            TableLayout(_VERSION_SCHEMA, partitioning, sort_by=catalog.PRINCIPAL_KEY),
        )

    def load(self, principals: DataFrame) -> None:
        """Load an initial snapshot. Any change takes precedence over it, even one merged earlier."""
        self._merge(catalog.get_initial_versions(principals))

    def apply(self, changes: DataFrame) -> None:
        self._merge(catalog.get_change_versions(changes))

    def read(self) -> DataFrame:
        """Return the principals that currently exist, with the ``server_principals`` schema."""
        return catalog.filter_existing_principals(self.table.read())

    def _merge(self, versions: DataFrame) -> None:
        existing = materialize(self.table.matching(versions, catalog.PRINCIPAL_KEY))
        self.table.update(
            existing, catalog.get_latest_versions(existing.unionByName(versions))
        )


def write_history(inputs: Inputs, path: str) -> Table:
    """Rebuild the SCD Type 2 history table from the initial snapshot and all changes."""
    table = Table(inputs.spark, path, PRINCIPAL_HISTORY_LAYOUT)
    history = catalog.history(
        inputs.read("server_principals"), inputs.read("principal_changes")
    )
    table.replace(history, table.partitions())
    return table
