"""Atomic, versioned updates to an output folder.

A job writes to a new numbered subfolder and publishes it by adding a marker file once all writes finish. Readers only
see published versions, so an interrupted job leaves earlier tables intact, tables in the same version become visible
together, and a job can read the table it replaces. This module never deletes data; the folder's owner is responsible
for expiring old versions.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from creaseline.sources import files

VERSION_PATTERN = "version-[0-9]*-*"
# Streams discover new versions through their markers, so Spark must not treat this name as a hidden file.
PUBLISHED_MARKER = "PUBLISHED"


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the folder's version paths, including unpublished ones, newest first."""
    return files.list_matching(spark, folder, VERSION_PATTERN)[::-1]


def is_published(spark: SparkSession, version: str) -> bool:
    """Return whether the version has the marker indicating that its write completed."""
    return files.exists(spark, files.join(version, PUBLISHED_MARKER))


def find_latest_published_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the folder's latest published version, or None if there is none."""
    return next(
        (
            version
            for version in list_versions(spark, folder)
            if is_published(spark, version)
        ),
        None,
    )


def generate_version_path(spark: SparkSession, folder: str) -> str:
    """Generate the next version's path. A random suffix prevents collisions between concurrent jobs."""
    version_numbers = (
        int(posixpath.basename(version).split("-")[1])
        for version in list_versions(spark, folder)
    )
    return files.join(
        folder,
        f"version-{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}",
    )


def publish(spark: SparkSession, version: str) -> None:
    """Make a fully written version visible to readers."""
    files.write_text(
        spark, files.join(version, PUBLISHED_MARKER), posixpath.basename(version)
    )


def write_tombstone(spark: SparkSession, version: str, name: str) -> None:
    """Mark an entry as deleted in an unpublished version, so that readers do not fall back to an older one."""
    files.create_marker(spark, _get_tombstone_path(version, name))


def _get_tombstone_path(version: str, name: str) -> str:
    return files.join(version, f"_ABSENT-{name}")


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path to write to, and publish it unless the `with` block raises."""
    version = generate_version_path(spark, folder)
    yield version
    publish(spark, version)


@contextmanager
def revised_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a version derived from the current one, which must be opened inside the `with` block.

    Uses optimistic concurrency control: if another job publishes in the meantime, this one fails instead of
    overwriting its changes. The check is not a lock, so two jobs that finish simultaneously can both pass it.
    """
    base_version = find_latest_published_version(spark, folder)
    with new_version(spark, folder) as version:
        yield version
        if find_latest_published_version(spark, folder) != base_version:
            raise FileExistsError(
                f"another job published in {folder} meanwhile; run this one again"
            )


def find_current(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return an entry's path in the latest published version that has it, falling back to the folder itself.

    Returns None if the entry does not exist or a later published version has a tombstone for it.
    """
    for version in list_versions(spark, folder):
        if files.exists(spark, files.join(version, name)) and is_published(
            spark, version
        ):
            return files.join(version, name)
        if files.exists(spark, _get_tombstone_path(version, name)) and is_published(
            spark, version
        ):
            return None
    unversioned_path = files.join(folder, name)
    return unversioned_path if files.exists(spark, unversioned_path) else None
