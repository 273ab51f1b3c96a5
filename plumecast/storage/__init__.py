"""Job output storage on a shared file system. Data written by other runs is never overwritten or deleted."""

from plumecast.storage.folders import (
    Folder,
    Journal,
    new_version,
    output_folder,
    publish,
    published,
    publishing,
    scratch_folder,
    superseded,
)
from plumecast.storage.tables import AppendTable, UpsertTable

__all__ = [
    "AppendTable",
    "Folder",
    "Journal",
    "UpsertTable",
    "new_version",
    "output_folder",
    "publish",
    "published",
    "publishing",
    "scratch_folder",
    "superseded",
]
