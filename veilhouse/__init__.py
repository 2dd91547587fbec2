"""Catalog-driven loading, retention, masking and sharing of business tables on PySpark."""

from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.objects import Mode, Step
from veilhouse.catalog.scope import Scope
from veilhouse.functions.horizons import Horizons
from veilhouse.ledger.requests import RunRequest
from veilhouse.operators.directory import Directory, IdentityTables
from veilhouse.session import build_session
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.folder import Feed, FolderSource
from veilhouse.sources.warehouse import Warehouse
from veilhouse.specs import MaskClass, SystemSpec, TablePolicy, TableSpec

__all__ = [
    "Buckets",
    "ControlCatalog",
    "Directory",
    "Feed",
    "FolderSource",
    "Horizons",
    "IdentityTables",
    "MaskClass",
    "Mode",
    "RunRequest",
    "Scope",
    "Step",
    "SystemSpec",
    "TablePolicy",
    "TableSpec",
    "Warehouse",
    "build_session",
]
