"""Near-duplicate documents by similarity sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm import shingles
from rankwise.llm.graph import connected_components
from rankwise.llm.joins import join_lookup
from rankwise.llm.text import slices
from rankwise.session import reliable_checkpoint

#: 64 bands of 6 coordinates: two sets of similarity 0.75 share no band in 4 of a million cases.
BANDS, ROWS = 64, 6
#: About so many pairs of one node are compared in one task.
NODE_PAIRS = 256


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        flat, bounds = shingles.shingle_sets(batch.column("text"))
        low, high = shingles.fingerprints(flat, bounds)
        keys = shingles.band_keys(shingles.similarity_sketches(flat, bounds, BANDS * ROWS), ROWS)
        keys = pa.ListArray.from_arrays(
            pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(low),
                               pa.array(high), keys],
                              ["doc_id", "n_shingles", "low", "high", "bands"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        flat, bounds = shingles.shingle_sets(batch.column("text"))
        sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.view(np.int64)))
        marks = shingles.parity_marks(flat, bounds)
        marks = pa.ListArray.from_arrays(
            pa.array(np.arange(len(marks) + 1, dtype=np.int32) * shingles.MARK_WORDS), pa.array(marks.ravel()))
        yield pa.record_batch([batch.column("doc_id"), sets, marks], ["node", "shingles", "marks"])


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of nodes that met in a band and are of similar size."""
    close = 100 * F.least("size", "other_size") >= 75 * F.greatest("size", "other_size")
    return met.where(close).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def _with_set(rows: DataFrame, pairs: DataFrame, sets: DataFrame, node: str, other: str) -> DataFrame:
    """``rows``, one for each pair, with the shingles of their ``node``.

    A node of very many pairs goes to several tasks, each with a share of them and a copy of its set.
    """
    parts = F.ceil(F.count("*") / NODE_PAIRS).cast("int").alias("parts")
    busy = reliable_checkpoint(pairs.groupBy(node).agg(parts).where("parts > 1"))
    n_parts = F.coalesce("parts", F.lit(1))
    dealt = join_lookup(rows, busy, [node]).withColumn("part", F.pmod(F.hash(other), n_parts)).drop("parts")
    own = join_lookup(sets.select(F.col("node").alias(node), F.col("shingles").alias(f"of_{node}")), busy, [node])
    copies = own.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1))).drop("parts")
    return dealt.join(copies, [node, "part"]).drop("part")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of 0.75 or more."""
    pairs = reliable_checkpoint(pairs)
    both = _with_set(_with_set(pairs, pairs, sets, "a", "b"), pairs, sets, "b", "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (both.withColumn("shared", shared)
            .where(100 * F.col("shared") >= 75 * (F.size("of_a") + F.size("of_b") - F.col("shared")))
            .select("a", "b"))


def _open_bands(members: DataFrame) -> DataFrame:
    """The members of bands whose nodes are still in more than one component."""
    bands = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    return members.join(bands, "band", "left_semi")


def _may_match(size: Column, other_size: Column, marks: Column, other_marks: Column) -> Column:
    """False only if the marks prove that two sets are less similar than 0.75.

    Such sets differ in over a seventh of their summed sizes, and marks differ in no more
    bits than the sets do in elements.
    """
    bits = [F.bit_count(F.element_at(marks, i + 1).bitwiseXOR(F.element_at(other_marks, i + 1)))
            for i in range(shingles.MARK_WORDS)]
    return 7 * sum(bits[1:], bits[0]) <= size + other_size


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Two documents are
    linked when their sets of five-word shingles (case of A-Z ignored) have a Jaccard
    similarity of 0.75 or more. Returns, for each row, doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links) and kept (doc_id = component_id).

    Documents with equal sets become one node. Nodes that share a band of their sketches
    are candidates. In place of all pairs of a band's nodes, each node is first compared
    with the band's smallest node only. Nodes that no link has joined by then are compared
    with the others of their bands, unless short bit marks of the two sets prove them too
    different. Every other pair left out is already in one group, so no
    link that the bands show is lost. Full sets decide every link.

    Null and empty texts have no shingles and are linked with nothing. Rows that repeat a
    doc_id with one text get one result each. Rows without a doc_id have a null
    component_id and are kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = docs.mapInArrow(_signatures, "doc_id long, n_shingles long, low long, high long, bands array<long>")
    signed = reliable_checkpoint(signed)
    equal = (signed.where("n_shingles > 0").groupBy("low", "high")
             .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"))
             .where("node is not null"))
    equal = reliable_checkpoint(equal)
    bands = (signed.join(equal, signed.doc_id == equal.node, "left_semi")
             .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"),
                     F.explode("bands").alias("band")).repartition("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = reliable_checkpoint(bands.join(shared.select("band"), "band").distinct())
    asked = members.select("node").distinct()
    sets = reliable_checkpoint(
        docs.join(asked.hint("shuffle_hash"), docs.doc_id == asked.node, "left_semi")
        .mapInArrow(_sets, "node long, shingles array<long>, marks array<long>"))

    # First each node with the smallest one of each band, then what is still apart.
    first = members.groupBy("band").agg(F.min("node").alias("b"), F.min_by("size", "node").alias("other_size"))
    links = _confirmed(_pairs(members.join(first, "band").where("node != b")), sets)
    links = reliable_checkpoint(links)
    groups = connected_components(links)
    apart = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = reliable_checkpoint(_open_bands(apart).join(sets.select("node", "marks"), "node"))
    others = apart.select("band", *(F.col(c).alias(n) for c, n in (
        ("node", "b"), ("component", "other"), ("size", "other_size"), ("marks", "other_marks"))))
    left = apart.join(others, "band").where((F.col("component") < F.col("other")) & _may_match(
        *map(F.col, ("size", "other_size", "marks", "other_marks"))))
    groups = connected_components(links.union(_confirmed(_pairs(left), sets)))

    named = equal.join(groups, "node", "left").select(
        F.col("low"), F.col("high"), F.coalesce("component", "node").alias("component_id"))
    return (signed.drop("bands").join(named, ["low", "high"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
