"""Prevent a job from resuming with different parameters than it started with.

An incrementally built table is only correct if every batch used the same plan, threshold and
period. Each parameter is pinned by an empty marker file whose name contains a hash of its value.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from plangap.sources import folders


class ParameterMismatchError(ValueError):
    """Raised when a table was created with different parameters, so resuming would mix results."""


def pin_parameters(spark: SparkSession, location: str, **params: object) -> None:
    """Pin new parameters at `location`; raise `ParameterMismatchError` if a pinned one differs."""
    folder = f"{location}/_terms"
    pinned = dict(name.split("=") for name in folders.list_names(spark, folder))
    digests = {
        name: sha256(str(value).encode()).hexdigest()[:16]
        for name, value in params.items()
    }
    if changed := [
        name for name in digests if pinned.get(name, digests[name]) != digests[name]
    ]:
        raise ParameterMismatchError(
            f"{location} was begun with another {' and '.join(changed)}; use a new output folder"
        )
    for name in digests.keys() - pinned.keys():
        folders.touch(spark, f"{folder}/{name}={digests[name]}")


def fingerprint(df: DataFrame) -> int | None:
    """Return an order-independent hash of the rows, which must be distinct."""
    return df.selectExpr("bit_xor(xxhash64(*))").first()[0]
