"""Auditing replicas of a WARC collection with Merkle trees.

Each file has a tree. Its leaves are the record hashes, and each inner node hashes, in order, the
nodes that start in a fixed offset range. The ranges do not depend on the records, so the trees of
two replicas stay aligned even where corruption has destroyed a record's boundaries.

A replica is hashed where it is stored. Only the trees are compared: first the roots, and then, one
level at a time, just the children of the nodes that differ.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plangap.llm.tasks import map_batches, open_file
from plangap.llm.warc import WarcFile
from plangap.operators.lookup import broadcast_if_small
from plangap.sources import folders
from plangap.sources.parquet import write_table
from plangap.sources.workspace import output_location, stage

# Size of the byte range covered by a node at each level above the leaves. The last is the root.
RANGE_BYTES = (2**16, 2**20, 2**24, 2**62)

_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "is_sound": pa.bool_(),
        "target_uri": pa.string(),
        "file": pa.string(),
    }
)


class MerkleNode(NamedTuple):
    """A record or corrupt span at level 0, or the parent of all nodes that start in a byte range."""

    level: int
    offset: int
    length: int
    digest: bytes
    is_sound: bool
    target_uri: str | None = None


def audit_replicas(spark: SparkSession, replicas: dict[str, str]) -> DataFrame:
    """Hash each named replica folder and report the differences using `compare_trees`."""
    return compare_trees(
        {name: hash_replica(spark, folder) for name, folder in replicas.items()}
    )


def hash_replica(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trees of all `.warc` and `.warc.gz` files under a folder, and return their nodes.

    Files are streamed, so they can be any size. The table is partitioned by level. If saved to
    `output_dir`, it can serve as a point-in-time snapshot of the replica in later audits.
    """
    reader = spark.read.format("binaryFile")
    warc_files = reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    paths = warc_files.select("path").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hash_files = partial(_hash_files, folders.qualify_path(spark, folder))
    nodes = map_batches(paths, hash_files, from_arrow_schema(_NODE_SCHEMA))
    return write_table(
        nodes, output_location(spark, output_dir, "fixity"), "trees", ["level"]
    )


def compare_trees(trees: dict[str, DataFrame]) -> DataFrame:
    """Find the records that differ between named replicas, with one row per faulty copy.

    Returns replica, file, offset, length, target_uri, problem, expected_digest, found_digest,
    `repair_from` (a correct replica) and `only_moved`. The expected content at each offset is
    chosen by a vote, in which a valid record outranks any number of corrupt ones. Ties prefer a
    present record over an absent one, and then the replica listed first.

    `problem` is 'corrupt' for bytes that are not a valid record, 'altered' for a record other than
    the expected one, 'missing' if nothing starts at the offset, and 'unexpected' if nothing should.
    Inserting or removing bytes shifts all later records in the file, so those are reported too.
    Such rows are flagged `only_moved`: every replica has the same number of intact copies of their
    records in that file. The remaining rows show where bytes were lost, added or changed.

    An empty or absent file is missing all its records. Identical replicas produce no rows, even if
    they are empty or identically corrupted; in the latter case the root's `is_sound` is false.
    """
    if len(trees) < 2:
        raise ValueError("an audit needs at least two replicas")
    tagged = (
        tree.withColumn("rank", F.lit(rank)) for rank, tree in enumerate(trees.values())
    )
    nodes = reduce(DataFrame.unionByName, tagged)
    differs = F.expr(
        f"count(*) < {len(trees)} OR min(digest) != max(digest) AS differs"
    )

    candidates = nodes.where(f"level = {len(RANGE_BYTES)}")
    for level, range_bytes in reversed(list(enumerate(RANGE_BYTES))):
        ranges = candidates.groupBy("file", F.col("offset").alias("parent")).agg(
            differs
        )
        parents = broadcast_if_small(stage(ranges.where("differs").drop("differs")))
        children = nodes.where(f"level = {level}")
        children = children.withColumn(
            "parent", F.expr(f"offset - offset % {range_bytes}")
        )
        candidates = children.join(parents, ["file", "parent"], "left_semi")
    candidates = stage(candidates)
    return _flag_moved_records(
        _find_faults_by_vote(candidates, list(trees)), candidates, len(trees)
    )


def iter_merkle_nodes(file: WarcFile) -> Iterator[MerkleNode]:
    """Yield the nodes of a file's Merkle tree in post-order, ending with the root."""

    def iter_leaves() -> Iterator[MerkleNode]:
        for span in file.spans():
            offset, length, is_record, target_uri = span
            digest = sha256()
            for chunk in file.content(span):
                digest.update(chunk)
            yield MerkleNode(0, offset, length, digest.digest(), is_record, target_uri)

    return reduce(_with_parents, range(1, len(RANGE_BYTES) + 1), iter_leaves())


def _with_parents(nodes: Iterator[MerkleNode], level: int) -> Iterator[MerkleNode]:
    range_bytes = RANGE_BYTES[level - 1]
    for index, descendants in groupby(nodes, lambda node: node.offset // range_bytes):
        digest = sha256(bytes([level]))
        length = 0
        is_valid = True
        for node in descendants:
            yield node
            if node.level == level - 1:
                digest.update(
                    node.offset.to_bytes(8) + node.length.to_bytes(8) + node.digest
                )
                length = length + node.length
                is_valid = is_valid and node.is_sound
        yield MerkleNode(level, index * range_bytes, length, digest.digest(), is_valid)


def _hash_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            for nodes in batched(
                iter_merkle_nodes(WarcFile(file, path.endswith(".gz"))), 10_000
            ):
                relative_paths = [path.removeprefix(f"{folder}/")] * len(nodes)
                yield pa.record_batch(
                    [*zip(*nodes), relative_paths], schema=_NODE_SCHEMA
                )


def _find_faults_by_vote(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Vote on each offset where any replica has a record, and return the copies that disagree."""
    record = F.struct("length", "digest", "is_sound", "target_uri")
    copies = (
        records.groupBy("file", "offset")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", record))).alias(
                "by_rank"
            )
        )
        .select("*", F.posexplode(F.lit(replicas)).alias("rank", "replica"))
        .withColumn("found", F.expr("by_rank[rank]"))
        .withColumn(
            "votes", F.count("*").over(Window.partitionBy("file", "offset", "found"))
        )
    )
    vote_window = Window.partitionBy("file", "offset").orderBy(
        F.expr("found.is_sound <=> false"), F.desc("votes"), F.isnull("found"), "rank"
    )
    problem = """CASE WHEN found IS NULL THEN 'missing' WHEN NOT found.is_sound THEN 'corrupt'
        WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END"""
    return (
        copies.withColumn("expected", F.first("found").over(vote_window))
        .withColumn("repair_from", F.first("replica").over(vote_window))
        .where("NOT found.digest <=> expected.digest")
        .selectExpr(
            "replica",
            "file",
            "offset",
            "coalesce(found.length, expected.length) AS length",
            "coalesce(expected.target_uri, found.target_uri) AS target_uri",
            f"{problem} AS problem",
            "lower(hex(expected.digest)) AS expected_digest",
            "lower(hex(found.digest)) AS found_digest",
            "if(expected.is_sound <=> false, NULL, repair_from) AS repair_from",
        )
    )


def _flag_moved_records(
    faults: DataFrame, records: DataFrame, n_replicas: int
) -> DataFrame:
    """Add `only_moved`. `records` need only cover differing subtrees, as the others cancel out."""
    counts = (
        f"array({', '.join(f'count_if(rank = {rank})' for rank in range(n_replicas))})"
    )
    is_replicated = F.expr(
        f"bool_and(is_sound) AND array_min({counts}) = array_max({counts})"
    )
    replication_status = records.groupBy("file", F.lower(F.hex("digest"))).agg(
        is_replicated
    )
    flagged = faults
    for side in ("expected", "found"):
        # Use the offset as the join key for absent records, so a missing file does not cause skew.
        keyed = flagged.withColumn(
            "key", F.expr(f"coalesce({side}_digest, string(offset))")
        )
        lookup = replication_status.toDF("file", "key", f"{side}_is_everywhere")
        flagged = keyed.join(lookup, ["file", "key"], "left")
    only_moved = (
        "expected_is_everywhere IS NOT FALSE AND found_is_everywhere IS NOT FALSE"
    )
    return flagged.selectExpr(*faults.columns, f"{only_moved} AS only_moved")
