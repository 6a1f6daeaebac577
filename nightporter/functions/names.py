"""Column expressions for building and parsing database instance names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    replace,
    substring_index,
    upper,
    when,
)

from nightporter.functions.columns import ColumnOrName, as_column

DEFAULT_INSTANCE = "MSSQLSERVER"


def canonical_name(server_name: ColumnOrName, domain: str, port: int) -> Column:
    r"""Build ``MACHINE.DOMAIN\INSTANCE,PORT``, assuming the fleet's standard domain and port."""
    name = as_column(server_name)
    qualified_name = when(
        name.contains("\\"), replace(name, lit("\\"), lit(f".{domain}\\"))
    ).otherwise(concat(name, lit(f".{domain}")))
    return upper(concat(qualified_name, lit(f",{port}")))


def connection_name(
    machine: ColumnOrName,
    domain: ColumnOrName,
    instance: ColumnOrName,
    ports: ColumnOrName,
) -> Column:
    """Build the connection address from a machine's actual domain and first configured port."""

    def prefix_if_nonempty(prefix: str, part: Column) -> Column:
        return when(part != "", concat(lit(prefix), part))

    return upper(
        concat_ws(
            "",
            machine,
            prefix_if_nonempty(".", as_column(domain)),
            when(upper(instance) != DEFAULT_INSTANCE, concat(lit("\\"), instance)),
            prefix_if_nonempty(",", substring_index(ports, ",", 1)),
        )
    )


def get_provider_name(instance_name: ColumnOrName) -> Column:
    """Return the provider name that an instance uses in its machine's event log."""
    name = upper(instance_name)
    return when(name == DEFAULT_INSTANCE, name).otherwise(concat(lit("MSSQL$"), name))


def extract_machine_name(instance: ColumnOrName) -> Column:
    r"""Extract ``MACHINE`` from ``MACHINE\INSTANCE``."""
    return substring_index(instance, "\\", 1)
