"""Exceptions that callers are expected to handle."""


class VeilhouseError(Exception):
    """Base class of all errors raised by this library."""


class SchemaError(VeilhouseError):
    """A table is missing a column required by its fixed schema or by the merge target."""


class RuleError(VeilhouseError):
    """A load or purge rule is contradictory or cannot be evaluated."""


class PolicyError(VeilhouseError):
    """A masking policy cannot be applied safely."""


class ScopeError(VeilhouseError):
    """A run requests an invalid combination of use case, systems, tables, steps and mode."""


class LedgerError(VeilhouseError):
    """A run ID is already in use, is unknown, or refers to a run with no remaining work."""


class RunStopped(VeilhouseError):
    """A run was stopped on request and can be resumed using its ID."""
