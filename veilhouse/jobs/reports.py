"""Reports on data quality, privacy, the purchasing process and load sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, unhex

from veilhouse.analytics import bots, privacy, process, quality, sizing
from veilhouse.analytics.suggestions import suggest_mask_classes
from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.tables import load_table_specs
from veilhouse.conventions import ACCOUNTS, BOT_LIST, CLIENT_ZONES, SYSTEM
from veilhouse.frames import union_all
from veilhouse.functions.times import utc_now
from veilhouse.jobs.purchasing import DOCUMENT_TABLES, HEADERS, HISTORY, LINES
from veilhouse.operators.directory import Directory, IdentityTables
from veilhouse.operators.masking import mask_hash
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.schemas import DATA_TABLES, DOCUMENT_KEY
from veilhouse.sources.scratch import materialize
from veilhouse.sources.warehouse import Warehouse


def source_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and referential integrity violations in the source tables before loading."""
    source = FolderSource(spark, data_dir)
    return quality.check_source_integrity(
        source.table(HEADERS), source.table(LINES), source.table(HISTORY)
    )


def catalog_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each requested table's catalog key uniquely identifies its rows."""
    source = FolderSource(spark, data_dir)
    # Systems that use the same key for a table share a single table scan.
    systems_by_key = {}
    for spec in load_table_specs(
        ControlCatalog.read(source), tables=set(DATA_TABLES) - {BOT_LIST}
    ):
        keys = tuple(spec.policy.keys(source.schema(spec.table).names))
        systems_by_key.setdefault((spec.table, keys), []).append(spec.system)

    def check_table_key(
        table: str, keys: tuple[str, ...], systems: list[str]
    ) -> DataFrame:
        counts_df = quality.check_key_quality(
            source.table(table).filter(col(SYSTEM).isin(systems)), keys
        )
        label_columns = lit(table).alias("table_name"), lit(",".join(keys)).alias(
            "key_columns"
        )
        return counts_df.select(SYSTEM, *label_columns, *counts_df.columns[1:])

    result_dfs = [
        check_table_key(table, keys, systems)
        for (table, keys), systems in systems_by_key.items()
    ]
    return union_all(result_dfs or [check_table_key(HEADERS, DOCUMENT_KEY, [])])


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per time zone and flag zones missing from the client's rules."""
    source = FolderSource(spark, data_dir)
    return quality.zone_coverage(source.table(ACCOUNTS), source.table(CLIENT_ZONES))


def masking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user column's values by the reason they are kept or masked, including unknown users."""
    source = FolderSource(spark, data_dir)
    user_columns = ["created_by", "changed_by", "approved_by"]
    return privacy.masking_coverage(
        source.table(HEADERS),
        user_columns,
        source.table(ACCOUNTS),
        source.table(BOT_LIST),
    )


def clear_text_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose unmasked ``ext_ref`` contains the ID of a masked user."""
    source = FolderSource(spark, data_dir)
    accounts_df = source.table(ACCOUNTS)
    bot_list_df = source.table(BOT_LIST)
    return privacy.find_clear_text_leaks(
        source.table(HEADERS), DOCUMENT_KEY, "ext_ref", accounts_df, bot_list_df
    )


def small_context_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find k-anonymity violations: contexts shared by fewer than five masked users, which risk re-identification."""
    source = FolderSource(spark, data_dir)
    return privacy.find_k_anonymity_violations(
        source.table(HISTORY), Directory.of(IdentityTables.read(source))
    )


def pseudonym_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pseudonyms that are reversible because another system or table exposes the same value in clear text."""
    source = FolderSource(spark, data_dir)
    tables = {name: source.table(name) for name in DOCUMENT_TABLES}
    return privacy.pseudonym_exposure(tables, ControlCatalog.read(source).policies)


def local_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each change timestamp to its user's time zone without exposing the user ID."""
    source = FolderSource(spark, data_dir)
    return process.local_change_times(
        source.table(HISTORY), IdentityTables.read(source)
    )


def automation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of changes made by bots and technical users per department and month."""
    source = FolderSource(spark, data_dir)
    return process.automation_rate(
        source.table(HISTORY), Directory.of(IdentityTables.read(source))
    )


def department_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document handovers between departments and compute their mean wait time."""
    source = FolderSource(spark, data_dir)
    return process.department_handovers(
        source.table(HISTORY), IdentityTables.read(source)
    )


def spend_by_pseudonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per vendor by joining the masked headers and lines on hashed keys."""
    source = FolderSource(spark, data_dir)

    def read_masked_table(table: str, id_columns: list[str]) -> DataFrame:
        """Hash the ID columns to binary. Hashes do not compress, so shuffling bytes instead of hex halves the size."""
        return mask_hash(source.table(table), id_columns).withColumns(
            {name: unhex(name) for name in id_columns}
        )

    spend_df = process.spend_by_vendor(
        read_masked_table(HEADERS, ["doc_id", "vendor_no"]),
        read_masked_table(LINES, ["doc_id", "shipper_no"]),
    )
    return spend_df.select(
        lower(F.hex("vendor_no")).alias("vendor_pseudonym"), *spend_df.columns[1:]
    )


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct documents and users with changes per system and month, to size delta loads."""
    return sizing.active_keys(FolderSource(spark, data_dir).table(HISTORY))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate change arrival lag quantiles per system, to check that the lookback window is long enough."""
    return sizing.lag_quantiles(FolderSource(spark, data_dir).table(HISTORY))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents, users and vendors that account for at least 1% of the change feed."""
    key_exprs = {
        "document": concat_ws("/", *DOCUMENT_KEY),
        "user": col("changed_by"),
        "vendor": col("vendor_no"),
    }
    return sizing.heavy_values(FolderSource(spark, data_dir).table(HISTORY), key_exprs)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the lines table to help choose keys, masking classes and columns to exclude."""
    return sizing.column_profile(FolderSource(spark, data_dir).table(LINES))


def bot_candidates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a model on known bots' behaviour, save it in the warehouse directory and score every active user."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    model_path = f"{warehouse.location}/models/bots-{utc_now():%Y%m%d-%H%M%S-%f}"
    features_df = materialize(
        bots.build_user_features(source.table(HISTORY), source.table(BOT_LIST))
    )
    bots.train_bot_model(features_df, model_path)
    return bots.score_users(features_df, model_path)


def mask_class_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a masking class for every catalog column and flag unmasked columns that may contain PII."""
    return suggest_mask_classes(
        ControlCatalog.read(FolderSource(spark, data_dir)).policies
    )
