"""Fixity audit of web archives with Merkle trees.

Every record of an archive file is hashed. Records are gathered by ordered ranges of offsets, 16
ranges form the next wider one, and each node's hash covers its children in order up to one root per
file. Two replicas are compared root by root; only below nodes that differ does the comparison go on,
down to the records that are damaged, missing or extra.

Records are rows of ``archive``, ``offset`` (byte position in the file) and ``record`` (bytes). A null
record hashes as an empty one. Rows repeated at the same place are part of the node's content, so a record
stored twice on one side only is reported. A null archive or offset is a place of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.session import stage

# Children of a node, and bytes that a lowest node spans.
FAN_OUT = 16
LEAF_BYTES = 1 << 16


def archive_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", pages_per_file: int = 1000) -> DataFrame:
    """Lay pages out as WARC response records: ``archive, offset, record`` and the page's id.

    Files hold the pages of a range of ids, in their order; pages without an id are spread over files by content.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), body)
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(page_id).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(F.col(url), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
        F.lit("\r\n\r\n"),
    )
    number = F.floor(F.coalesce(F.col(page_id), F.xxhash64(url, html)) / pages_per_file)
    laid = pages.select(
        F.format_string("pages-%08d.warc", number).alias("archive"),
        F.col(page_id),
        F.encode(record, "UTF-8").alias("record"),
    )
    before = Window.partitionBy("archive").orderBy(page_id, "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0))
    return laid.select("archive", offset.cast("long").alias("offset"), "record", page_id)


def _hash(children: Column) -> Column:
    """SHA-256 over ordered children."""
    return F.sha2(F.array_join(F.transform(F.sort_array(children), lambda c: F.concat_ws(":", c["at"].cast("string"), c["hash"])), ","), 256)


def hash_records(records: DataFrame) -> DataFrame:
    """``archive, offset, bytes, hash`` of every record; a record stored repeatedly carries its count in the hash."""
    content = F.coalesce(F.col("record"), F.lit(b""))
    hashed = records.select("archive", "offset", F.octet_length(content).cast("long").alias("bytes"), F.sha2(content, 256).alias("hash"))
    copies = hashed.groupBy("archive", "offset", "bytes", "hash").agg(F.count("*").alias("copies"))
    return copies.withColumn("hash", F.when(F.col("copies") == 1, F.col("hash")).otherwise(F.concat_ws("*", "hash", "copies"))).drop("copies")


def grow_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes ``archive, at, hash`` per level, from the lowest ranges to one root per archive."""
    node = lambda df, at: df.groupBy("archive", at.alias("at")).agg(F.collect_list(F.struct("at", "hash")).alias("_children"))
    place = leaves.withColumn("at", F.col("offset"))
    out = []
    for level in range(levels):
        width = LEAF_BYTES if level == 0 else FAN_OUT
        nodes = node(place, F.floor(F.col("at") / width)).select("archive", "at", _hash(F.col("_children")).alias("hash"))
        place = stage(nodes, f"merkle-level-{level}")
        out.append(place)
    return out


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas.

    Returns ``archive, offset, status, primary_bytes, replica_bytes``; status is ``damaged`` (both have a
    record there, with other bytes), ``missing`` (only the primary has it) or ``extra`` (only the replica).
    """
    sides = [stage(hash_records(side), "record-hashes") for side in (primary, replica)]
    farthest = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels, span = 1, LEAF_BYTES
    while span <= farthest:
        levels, span = levels + 1, span * FAN_OUT
    trees = [grow_tree(side, levels) for side in sides]

    suspects = None
    for level in reversed(range(levels)):
        ours, theirs = (tree[level] for tree in trees)
        if suspects is not None:
            ours, theirs = (below(side, suspects, FAN_OUT) for side in (ours, theirs))
        suspects = stage(differing(ours, theirs).select("archive", "at"), f"suspects-{level}")
    ours, theirs = (below(side.withColumn("at", F.col("offset")), suspects, LEAF_BYTES) for side in sides)
    listed = [
        side.groupBy("archive", "at").agg(F.sum("bytes").alias("bytes"), F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash"))
        for side in (ours, theirs)
    ]
    damage = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("primary_hash").isNull(), "extra").otherwise("damaged")
    found = differing(*listed).withColumnRenamed("at", "offset")
    return found.select("archive", "offset", damage.alias("status"), "primary_bytes", "replica_bytes")


def below(nodes: DataFrame, suspects: DataFrame, width: int) -> DataFrame:
    """The nodes or records whose parent range is among ``suspects``."""
    n, s = nodes.alias("n"), suspects.alias("s")
    parent = F.floor(F.col("n.at") / width)
    return n.join(s, F.col("n.archive").eqNullSafe(F.col("s.archive")) & parent.eqNullSafe(F.col("s.at")), "left_semi")


def differing(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Places whose hashes differ or that only one side has, with both sides' other columns."""

    def placed(side: DataFrame, name: str) -> DataFrame:
        others = [c for c in side.columns if c not in ("archive", "at")]
        return side.select(F.struct("archive", "at").alias("place"), *(F.col(c).alias(f"{name}_{c}") for c in others))

    joined = placed(primary, "primary").join(placed(replica, "replica"), "place", "full_outer")
    changed = joined.filter(~F.col("primary_hash").eqNullSafe(F.col("replica_hash")))
    return changed.select("place.*", *(c for c in changed.columns if c != "place"))
