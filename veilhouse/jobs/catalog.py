"""Reports on the control catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, lit, size, transform

from veilhouse.catalog import dependencies, grants, objects, scope, tables
from veilhouse.catalog.control import TABLE_KEY, ControlCatalog
from veilhouse.functions.text import join_list
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.schemas import RULE_FIELDS


def read_column_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the column policies with normalized flags and the treatment for each masking class."""
    return _read_catalog(spark, data_dir).policies


def table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one load specification per system and table, flagging rule conflicts between use cases."""
    key_columns = F.filter("columns", lambda c: c["is_key"])["name"]
    column_labels = transform(
        "columns", lambda c: concat(c["name"], lit(":"), c["mask_class"])
    )
    return tables.table_specs(_read_catalog(spark, data_dir)).select(
        *TABLE_KEY,
        size("use_cases").cast("bigint").alias("use_case_count"),
        "has_conflict",
        *RULE_FIELDS,
        join_list(key_columns).alias("key_columns"),
        join_list(column_labels).alias("column_list"),
    )


def extraction_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns required for full and delta extractions of each table."""
    return tables.extraction_columns(_read_catalog(spark, data_dir)).select(
        *TABLE_KEY,
        "load_kind",
        col("columns").isNull().alias("all_columns"),
        array_join("columns", ",").alias("column_list"),
    )


def sensitive_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that contain personal data and are therefore shared with an anonymized view."""
    return tables.sensitive_tables(_read_catalog(spark, data_dir))


def catalog_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog errors that would break loading, purging, masking or sharing."""
    return tables.catalog_findings(_read_catalog(spark, data_dir))


def systems_by_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each use case's source systems and their capabilities."""
    return scope.systems_by_use_case(_read_catalog(spark, data_dir))


def landed_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each use case's requested tables have been landed."""
    return scope.landed_in_scope(_read_catalog(spark, data_dir))


def dry_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table and view that steps 1 to 7 would process, without writing anything."""
    return objects.plan_objects(_read_catalog(spark, data_dir))


def reconcile_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the action for each requested or existing landing table in ADD, UPDATE and RECREATE modes."""
    return objects.reconcile_objects(_read_catalog(spark, data_dir), list(objects.Mode))


def use_case_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the redacted, anonymized and time zone views that each use case may access."""
    return grants.use_case_grants(_read_catalog(spark, data_dir))


def stale_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views that the next provisioning run will drop."""
    return grants.stale_views(_read_catalog(spark, data_dir))


def table_dependency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's depth in the dependency graph and whether it is part of a cycle."""
    return dependencies.table_dependency_order(_read_catalog(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> ControlCatalog:
    return ControlCatalog.read(FolderSource(spark, data_dir))
