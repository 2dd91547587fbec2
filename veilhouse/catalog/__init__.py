"""The control catalog: the tables each use case requests, and how they are loaded, purged and masked.

The catalog holds table and column metadata, so it scales with the number of systems, not with data volume.
"""
