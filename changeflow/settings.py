"""A deployment's sources, destination, status tables and deliveries. `examples/settings.toml` shows the format."""

import os
import tomllib
from collections.abc import Callable, Mapping
from functools import reduce
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    lower,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from changeflow.errors import ConfigError
from changeflow.jobs.export import Exporter
from changeflow.jobs.groups import CONFIG_SCHEMA, GroupRunner
from changeflow.jobs.replicate import Replicator
from changeflow.plans.progress import (
    DATABASE_DESTINATION,
    EXPORT_STATUS,
    SYNC_STATUS,
    StatusTableSpec,
)
from changeflow.retry import RetryPolicy
from changeflow.session import create_small_df
from changeflow.sinks.jdbc import Database
from changeflow.sinks.jdbc_destination import JdbcDestination
from changeflow.sinks.parquet_destination import ParquetDestination
from changeflow.sinks.status import (
    CatalogStatusTable,
    FileStatusTable,
    JdbcStatusTable,
    StatusTable,
)
from changeflow.sinks.tables import Partitioning, TableStore
from changeflow.sources.delta import DeltaSource
from changeflow.sources.parquet import HISTORY_SCHEMA, ParquetSource
from changeflow.sources.table import LAYERS, SourceRegistry, SourceTable

SOURCE_FORMATS = {"parquet": ParquetSource, "delta": DeltaSource}
# Placeholder in status and destination locations, replaced with the current table's layer.
LAYER_FIELD = "{layer}"


class Settings:
    """Builds jobs from a settings file. A section is required only by the jobs that use it.

    If `layer` is set, sources and deliveries are filtered to that layer.
    """

    def __init__(
        self, spark: SparkSession, sections: Mapping, layer: str | None = None
    ):
        self._spark = spark
        self._sections = sections
        self._layer = layer
        self._all_sources = SourceRegistry(map(self._source, self._section("sources")))
        self.sources = SourceRegistry(
            source for source in self._all_sources if layer in (None, source.layer)
        )
        self._status_per_layer = LAYER_FIELD in str(sections.get("status"))
        if not self._status_per_layer and any(
            len(self.sources.layers_of(table.name)) > 1 for table in self.sources
        ):
            raise ConfigError(
                f"sources in several layers share a name, so the place of the status must hold {LAYER_FIELD}"
            )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Settings":
        try:
            return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read the settings in {path}: {error}") from error

    def by_layer(self) -> list["Settings"]:
        """Return one `Settings` per layer if status is tracked per layer, otherwise `[self]`."""
        if not self._status_per_layer:
            return [self]
        return [
            Settings(self._spark, self._sections, layer)
            for layer in dict.fromkeys(s.layer for s in self.sources)
        ]

    def for_table(self, name: str) -> tuple["Settings", SourceTable]:
        """Resolve a `table` or `layer.table` name to its settings and source."""
        layer, _, table = name.partition(".")
        source = (
            self.sources.table(table, layer)
            if table and layer in LAYERS
            else self.sources.table(name)
        )
        return (
            Settings(self._spark, self._sections, source.layer)
            if self._status_per_layer
            else self
        ), source

    def status(self, spec: StatusTableSpec) -> StatusTable:
        """Return the status table. A new one is seeded from its `initial_status` catalog table, if configured."""
        if self._status_per_layer and not self._layer:
            raise ConfigError(
                "each layer has its own status; take the settings of one from by_layer or for_table"
            )
        section = self._in_layer(self._section("status"))
        seed_table = self._in_layer(self._sections.get("initial_status", {})).get(
            spec.name
        )
        seed_df = self._spark.read.table(seed_table) if seed_table else None
        if "path" in section:
            return FileStatusTable(self._spark, section["path"], spec, seed_df)
        if "catalog_schema" in section:
            return CatalogStatusTable(
                self._spark, section["catalog_schema"], spec, seed_df
            )
        return JdbcStatusTable(self._database("status"), spec, seed_df)

    def replicator(self) -> Replicator:
        section = self._in_layer(self._section("destination"))
        if "path" in section:
            partition_configs = section.get("partitioning", {})
            partitioning = {
                table: _build_from_section("destination", config, Partitioning)
                for table, config in partition_configs.items()
            }
            destination = ParquetDestination(
                TableStore(self._spark, section["path"]), partitioning
            )
        else:
            destination = JdbcDestination(self._database("destination"))
        config = self._in_layer(self._sections.get("replication", {}))
        if "quarantine" in config:
            config["quarantine"] = TableStore(self._spark, config["quarantine"])
        return _build_from_section(
            "replication", config, Replicator, destination, self.status(SYNC_STATUS)
        )

    def exporter(self) -> Exporter:
        return _build_from_section(
            "exports",
            self._sections.get("exports"),
            Exporter,
            self.sources,
            self.status(EXPORT_STATUS),
        )

    def group_runner(self) -> GroupRunner:
        replicator = self.replicator() if "destination" in self._sections else None
        return _build_from_section(
            "groups",
            self._sections.get("groups"),
            GroupRunner,
            self.exporter(),
            replicator,
        )

    def deliveries(self) -> DataFrame:
        """Return the delivery configuration. Entries without a known layer inherit their source's layer."""
        deliveries_df = self._all_deliveries()
        if not self._layer:
            return deliveries_df
        sources = list(self._all_sources)
        explicit_layer = when(
            col("layer").isin([source.layer for source in sources]), col("layer")
        )
        inferred_layers = [
            when(col("source_table") == source.name, source.layer) for source in sources
        ]
        layer = coalesce(explicit_layer, *inferred_layers, lit(sources[0].layer))
        if LAYER_FIELD not in str(self._sections.get("destination")):
            target = lower(
                coalesce(nullif(col("target_table"), lit("")), "source_table")
            )
            layer_counts_df = (
                deliveries_df.filter(col("destination_type") == DATABASE_DESTINATION)
                .groupBy(target)
                .agg(count_distinct(layer))
            )
            if shared_targets := sorted(
                name for name, count in layer_counts_df.collect() if name and count > 1
            ):
                raise ConfigError(
                    f"several layers would write to the target(s) {', '.join(shared_targets)}"
                )
        return deliveries_df.filter(layer == self._layer)

    def _all_deliveries(self) -> DataFrame:
        """Load deliveries from a Parquet table or from inline entries, which are assigned IDs starting at 1."""
        section = self._section("deliveries")
        schema = StructType.fromDDL(CONFIG_SCHEMA)
        if isinstance(section, Mapping):
            return self._spark.read.schema(schema).parquet(section["path"])
        if unknown_keys := {name for entry in section for name in entry} - set(
            schema.names
        ):
            raise ConfigError(
                f"deliveries have no setting {', '.join(sorted(unknown_keys))}"
            )
        entries = [
            {
                **entry,
                "entry_id": entry_id,
                "auto_find": str(entry.get("auto_find", "bucket_url" not in entry)),
            }
            for entry_id, entry in enumerate(section, 1)
        ]
        return create_small_df(
            self._spark,
            [[entry.get(name) for name in schema.names] for entry in entries],
            schema,
        )

    def history(self) -> DataFrame:
        """Return the union of all readable source commit histories, tagged with `table_name`."""
        history_dfs = [
            source.history().withColumn("table_name", lit(source.name))
            for source in self.sources
            if source.has_readable_history()
        ]
        return reduce(
            DataFrame.unionByName,
            history_dfs,
            create_small_df(self._spark, [], HISTORY_SCHEMA),
        )

    def _section(self, name: str):
        if not self._sections.get(name):
            raise ConfigError(f"the settings lack the section {name}")
        return self._sections[name]

    def _in_layer(self, section: Mapping) -> dict:
        templates = {
            name: value
            for name, value in section.items()
            if isinstance(value, str) and self._layer
        }
        return {
            **section,
            **{
                name: value.replace(LAYER_FIELD, self._layer)
                for name, value in templates.items()
            },
        }

    def _source(self, entry: Mapping) -> SourceTable:
        config = dict(entry)
        source_format = config.pop("format", "parquet")
        if source_format not in SOURCE_FORMATS:
            raise ConfigError(
                f"a source's format must be one of {', '.join(SOURCE_FORMATS)}, not {source_format!r}"
            )
        return _build_from_section(
            "sources", config, SOURCE_FORMATS[source_format], self._spark
        )

    def _database(self, name: str) -> Database:
        """Build a `Database`, expanding `$NAME` environment variables in options to keep secrets out of the file."""
        section = self._in_layer(self._section(name))
        raw_options = section.get("options", {})
        try:
            options = {
                key: Template(str(value)).substitute(os.environ)
                for key, value in raw_options.items()
            }
        except KeyError as error:
            raise ConfigError(
                f"the section {name} needs the environment variable {error.args[0]}"
            ) from None
        return _build_from_section(
            name, {**section, "options": options}, Database, self._spark
        )


def _build_from_section(
    section_name: str, config: Mapping | None, constructor: Callable, *args
):
    """Call the constructor with a section's values as keyword arguments."""
    kwargs = dict(config or {})
    try:
        if "retry" in kwargs:
            kwargs["retry"] = RetryPolicy(**kwargs["retry"])
        return constructor(*args, **kwargs)
    except TypeError as error:
        raise ConfigError(
            f"the section {section_name} is not valid: {error}"
        ) from error
