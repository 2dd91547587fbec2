"""Jobs that build the masked views, the user directory and the time zone dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from veilhouse.analytics.quality import fill_profile, row_counts, value_profile
from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.grants import use_case_grants
from veilhouse.catalog.tables import load_table_specs
from veilhouse.conventions import BOT_LIST, CHANGE_SEQ, SYSTEM
from veilhouse.frames import union_all
from veilhouse.jobs.purchasing import (
    DELTA_TS,
    DOCUMENT_TABLES,
    HEADERS,
    HISTORY,
    LINES,
    SNAPSHOT_TS,
    header_policy,
    header_spec,
    line_policy,
)
from veilhouse.operators import timezones
from veilhouse.operators.changes import load_delta
from veilhouse.operators.directory import Directory, IdentityTables
from veilhouse.operators.extract import load_full
from veilhouse.operators.masking import mask_hash, mask_unless_bot, mask_user_org
from veilhouse.plans.findings import Findings
from veilhouse.plans.loading import InPlaceLanding, add_change_flag
from veilhouse.plans.publishing import (
    publish_anonymized,
    publish_views,
    publish_redacted,
    publish_timezones,
    store_directory,
)
from veilhouse.plans.sharing import Grant, load_grants, provision, share
from veilhouse.session import run_in_parallel
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.schemas import DOCUMENT_KEY
from veilhouse.sources.warehouse import Warehouse


class DocumentViews:
    """Publishes the catalog's views over all requested document tables, landed in place."""

    def __init__(self, source: FolderSource, warehouse: Warehouse):
        self.catalog = ControlCatalog.read(source)
        self.findings = Findings()
        self._identities = IdentityTables.read(source)
        self._warehouse = warehouse
        self._systems = self.catalog.system_specs
        self._specs = load_table_specs(self.catalog, tables=DOCUMENT_TABLES)
        landing = InPlaceLanding(source, warehouse, SNAPSHOT_TS)
        for spec in self._specs:
            landing.land(spec.table, spec.system)

    def redacted(self) -> list[str]:
        """Publish a redacted view for each table with a valid policy and return the view names."""
        return publish_views(
            self._warehouse, publish_redacted, self._specs, self._systems, self.findings
        )

    def anonymized(self) -> list[str]:
        """Publish anonymized views for each system's ``anon_tables`` with a valid policy and return the view names."""
        store_directory(self._warehouse, self._identities)
        anon_specs = [
            spec
            for spec in self._specs
            if spec.table in self._systems[spec.system].anon_tables
        ]
        return publish_views(
            self._warehouse,
            publish_anonymized,
            anon_specs,
            self._systems,
            self.findings,
        )

    def timezones(self) -> list[str]:
        """Publish a time zone view for each system with time zones enabled and return the view names."""
        return publish_timezones(
            self._warehouse, self._identities, self._systems.with_timezones
        )


def redacted_headers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish and return a view of the document headers with all sensitive columns set to null."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    landing = InPlaceLanding(source, warehouse, SNAPSHOT_TS).land(HEADERS)
    return warehouse.table(
        publish_redacted(
            warehouse, landing, header_policy(source.schema(HEADERS).names)
        )
    )


def anonymized_headers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the document headers with human users masked, keeping bots, technical users and user attributes."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    store_directory(warehouse, IdentityTables.read(source))
    landing = InPlaceLanding(source, warehouse, SNAPSHOT_TS).land(HEADERS)
    return warehouse.table(
        publish_anonymized(
            warehouse, landing, header_policy(source.schema(HEADERS).names)
        )
    )


def anonymized_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the document lines, anonymized in the same way as the headers."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    store_directory(warehouse, IdentityTables.read(source))
    landing = InPlaceLanding(source, warehouse, SNAPSHOT_TS).land(LINES)
    return warehouse.table(
        publish_anonymized(warehouse, landing, line_policy(source.schema(LINES).names))
    )


def redacted_views_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish redacted document views using each system's policies and profile their completeness."""
    warehouse = warehouse or Warehouse.scratch(spark)
    view_names = DocumentViews(FolderSource(spark, data_dir), warehouse).redacted()
    return fill_profile(spark, {name: warehouse.table(name) for name in view_names})


def anonymized_views_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish anonymized document views using each system's policies and profile their values."""
    warehouse = warehouse or Warehouse.scratch(spark)
    view_names = DocumentViews(FolderSource(spark, data_dir), warehouse).anonymized()
    return value_profile(spark, {name: warehouse.table(name) for name in view_names})


def provision_documents(
    source: FolderSource, warehouse: Warehouse, use_cases: list[str]
) -> DataFrame:
    """Publish all document and time zone views, apply the grants, and return row counts per namespace and object."""
    views = DocumentViews(source, warehouse)
    run_in_parallel(
        source.spark,
        lambda publish: publish(),
        [views.redacted, views.anonymized, views.timezones],
    )
    is_in_scope = col("table_name").isNull() | col("table_name").isin(*DOCUMENT_TABLES)
    provision(
        warehouse,
        use_cases,
        load_grants(use_case_grants(views.catalog).filter(is_in_scope)),
        views.findings,
    )

    def read_objects(use_case: str) -> dict[tuple, DataFrame]:
        namespace = warehouse.namespace(use_case)
        return {
            (use_case, name, kind.value): namespace.table(name)
            for name, kind in namespace.objects().items()
        }

    object_dfs = {
        key: df
        for dfs in run_in_parallel(source.spark, read_objects, use_cases)
        for key, df in dfs.items()
    }
    return row_counts(
        source.spark,
        "use_case string, object_name string, object_type string",
        object_dfs,
    )


def refresh_anonymized(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Share the anonymized headers view, merge the change feed into its base table, and return the consumer's view.

    Masking is applied at read time, so merged rows are never exposed unmasked or masked
    twice. Only the view definition needs a refresh, to expose the new change flag.
    """
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    spec = header_spec(source.schema(HEADERS).names)
    warehouse.replace(HEADERS, load_full(source.table(HEADERS), spec, SNAPSHOT_TS))
    store_directory(warehouse, IdentityTables.read(source))
    grant = Grant("CONSUMER", None, publish_anonymized(warehouse, HEADERS, spec.policy))
    consumer_namespace = warehouse.namespace(grant.use_case)
    share(warehouse, consumer_namespace, grant, Findings())

    add_change_flag(warehouse, HEADERS)
    feed_df = source.table(HISTORY).filter(
        col(SYSTEM).isin(ControlCatalog.read(source).system_specs.with_delta)
    )
    warehouse.replace(
        HEADERS, load_delta(warehouse.table(HEADERS), feed_df, DOCUMENT_KEY, DELTA_TS)
    )
    publish_anonymized(warehouse, HEADERS, spec.policy, delta=True)
    return consumer_namespace.table(grant.view)


def mask_wide_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask all three user columns of the change feed and add the user and organization attributes for each."""
    source = FolderSource(spark, data_dir)
    user_columns = ["created_by", "changed_by", "approved_by"]
    changes_df = source.table(HISTORY).select(CHANGE_SEQ, *DOCUMENT_KEY, *user_columns)
    return mask_user_org(
        changes_df, user_columns, Directory.build(IdentityTables.read(source))
    )


def mask_without_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the change feed using only the bot list: keep bot user IDs and pseudonymize identifiers by hashing."""
    source = FolderSource(spark, data_dir)
    hash_columns = ["doc_id", "ref_doc_id", "vendor_no", "note"]
    changes_df = source.table(HISTORY).select(CHANGE_SEQ, "changed_by", *hash_columns)
    return mask_hash(
        mask_unless_bot(changes_df, ["changed_by"], source.table(BOT_LIST)),
        hash_columns,
    )


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lookup row per user with type, visibility, time zone, cost center and department."""
    return Directory.of(IdentityTables.read(FolderSource(spark, data_dir))).flattened()


def timezone_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a time zone view for each system with time zones enabled and return their union."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    identities = IdentityTables.read(source)
    timezone_systems = ControlCatalog.read(source).system_specs.with_timezones
    if not timezone_systems:
        return timezones.timezone_dimension(
            identities.accounts, identities.client_zones
        ).limit(0)
    return union_all(
        map(warehouse.table, publish_timezones(warehouse, identities, timezone_systems))
    )
