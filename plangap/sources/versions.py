"""Versioned outputs with atomic publishing.

Each run writes to a new numbered folder and marks it as published once all files are written. The
current output is the highest published version, so an interrupted run leaves the previous output
in place. Nothing is renamed or deleted, which makes this safe on object stores and lets a job read
the version it is replacing.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from plangap.sources import folders
from plangap.sources.workspace import output_location

PUBLISHED_MARKER = "_PUBLISHED"

_VERSION = re.compile(r"v(\d{8})-")
_BATCHES = re.compile(r"-batch-(\d+)-to-(\d+)$")
_log = logging.getLogger(__name__)


@contextmanager
def new_version(
    spark: SparkSession, location: str, batches: range | None = None
) -> Iterator[str]:
    """Yield a new version folder and publish it if the block exits without an error.

    If `batches` is given, the version replaces only those batches of the output.
    """
    suffix = f"-batch-{batches[0]}-to-{batches[-1]}" if batches else ""
    used_numbers = [
        int(_VERSION.match(name)[1]) for name in _version_names(spark, location)
    ]
    folder = (
        f"{location}/v{max(used_numbers, default=0) + 1:08d}-{uuid4().hex[:8]}{suffix}"
    )
    yield folder
    _publish(spark, folder)


@contextmanager
def resumed_version(
    spark: SparkSession, location: str, milestone: str
) -> Iterator[str]:
    """Like `new_version`, but resume the latest version if its run stopped after `milestone`.

    A milestone is a marker file that a run writes to its folder after an expensive step.
    """
    latest = next(iter(_list_versions_newest_first(spark, location)), None)
    if (
        latest
        and not _is_published(spark, latest)
        and folders.exists(spark, f"{latest}/{milestone}")
    ):
        yield latest
        _publish(spark, latest)
    else:
        with new_version(spark, location) as folder:
            yield folder


@contextmanager
def publishing(spark: SparkSession, output_dir: str | None, name: str) -> Iterator[str]:
    """Yield the folder for the next version of output `name` and publish it on success."""
    with new_version(spark, output_location(spark, output_dir, name)) as folder:
        yield folder


def published_versions(spark: SparkSession, location: str) -> Iterator[str]:
    """Return the published version folders, newest first."""
    return (
        folder
        for folder in _list_versions_newest_first(spark, location)
        if _is_published(spark, folder)
    )


def current_version(spark: SparkSession, location: str) -> str | None:
    """Return the latest published version folder, or None if there is none."""
    return next(published_versions(spark, location), None)


def get_batch_range(folder: str) -> range:
    """Return the batch IDs that a version covers. A non-incremental output counts as batch 0."""
    match = _BATCHES.search(folder)
    return range(int(match[1]), int(match[2]) + 1) if match else range(1)


def live_versions(spark: SparkSession, location: str) -> list[str]:
    """Return the published, non-superseded versions that make up the output, oldest first."""
    live = []
    for folder in _list_versions_newest_first(spark, location):
        is_superseded = (
            live and get_batch_range(folder).stop > get_batch_range(live[-1]).start
        )
        if not is_superseded and _is_published(spark, folder):
            live.append(folder)
    return live[::-1]


def superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """Return superseded or abandoned version folders, which new readers do not need.

    Folders newer than the latest live version are excluded, as a run may still be writing them.
    """
    live = live_versions(spark, location)
    all_versions = reversed(_list_versions_newest_first(spark, location))
    return [
        folder
        for folder in all_versions
        if live and folder < live[-1] and folder not in live
    ]


def _publish(spark: SparkSession, folder: str) -> None:
    folders.touch(spark, f"{folder}/{PUBLISHED_MARKER}")
    _log.info("published %s", folder)


def _is_published(spark: SparkSession, folder: str) -> bool:
    return folders.exists(spark, f"{folder}/{PUBLISHED_MARKER}")


def _list_versions_newest_first(spark: SparkSession, location: str) -> list[str]:
    return [f"{location}/{name}" for name in reversed(_version_names(spark, location))]


def _version_names(spark: SparkSession, location: str) -> list[str]:
    return [
        name for name in folders.list_names(spark, location) if _VERSION.match(name)
    ]
