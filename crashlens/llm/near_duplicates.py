"""Near-duplicate documents: MinHash candidates, exact confirmation, components.

A document's set holds the hashes of its distinct runs of ``width`` words (its
whole word sequence when it has fewer). Documents are linked when the Jaccard
similarity of their sets reaches a threshold.

1. Each document gets many universal-hash minima over its set. Groups of
   ``BAND_ROWS`` minima form bands; documents that agree on a band are
   candidates. A pair at similarity 0.8 is missed with probability 4e-7.
2. Documents with the same set are one class, and only its smallest doc_id
   takes part in the search, so a thousand copies cost as much as one.
3. Members of a band bucket are compared on their full sets with the bucket's centre, the
   document that shares band values most often, such as the original of edited copies. Two members that are both linked with it need no
   comparison. Of the others, two can only be linked if both share enough with the centre,
   or if they share shingles that the centre lacks; pairs found by these rules are
   the only ones compared. A large group of edited copies so costs about one comparison per
   copy, and no link between components is lost.
4. Signatures rule out clearly different ones among the pairs of members; the rest is confirmed
   on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.key_filter import KeyFilter
from crashlens.llm.tables import packed, stored
from crashlens.llm.words import Words, mix, span_hashes, word_blocks

BANDS, BAND_ROWS = 28, 4
#: A signature estimates the similarity with a standard error of 0.04 at most; pairs this far below the threshold are not confirmed.
SIGNATURE_SLACK = 0.2
_RNG = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RNG.integers(0, 2**63, (BANDS * BAND_ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 2**64, (BANDS * BAND_ROWS, 1), dtype=np.uint64)

SKETCH = "doc_id long, n_shingles long, content binary, signature binary, bands array<long>"


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block."""
    first = words.first
    n = np.maximum(len(words.hashes) - width + 1, 0)
    at = np.arange(n)
    runs = span_hashes(words.hashes, at, at + width)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= width:
            yield np.unique(runs[begin : end - width + 1])
        elif end > begin:
            yield span_hashes(words.hashes[begin:end], np.array([0]), np.array([end - begin]))
        else:
            yield np.zeros(0, np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * BAND_ROWS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (_FACTORS * shingles[at : at + 2048] + _SHIFTS).min(axis=1))
    return least


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"], lower=True):
                sizes, contents, signatures, bands = [], [], [], []
                for shingles in shingle_sets(words, width):
                    sizes.append(len(shingles))
                    contents.append(blake2b(shingles, digest_size=16).digest())
                    if len(shingles):
                        least = _minima(shingles)
                        signatures.append(mix(least).astype(np.uint8).tobytes())
                        rows = least.reshape(BANDS, BAND_ROWS)
                        ends = np.arange(BAND_ROWS, BANDS * BAND_ROWS + 1, BAND_ROWS)
                        keys = span_hashes(rows.ravel(), ends - BAND_ROWS, ends) + np.arange(BANDS, dtype=np.uint64)
                        bands.append(keys.view(np.int64))
                    else:
                        signatures.append(b"")
                        bands.append([])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][words.rows], pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                     pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "content", "signature", "bands"],
                )

    return run


def _sets(width: int, wanted: KeyFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch["doc_id"].to_numpy(zero_copy_only=False))))
            for words in word_blocks(batch["text"], lower=True):
                sets = [s.tobytes() for s in shingle_sets(words, width)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][words.rows], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return run


def _alike(threshold_pct: int):
    """Keep pairs whose signatures (``x``, ``y``) don't rule out the threshold."""
    least = threshold_pct / 100 - SIGNATURE_SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BANDS * BAND_ROWS) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= least))

    return run


def _compare(threshold_pct: int):
    """Compare the full sets (``x``, ``y``) of each pair.

    ``counts`` has the number of shingles of ``a`` by their first six bits, first of those shared with ``b``,
    then of the others: what ``a`` and a third document have in common is at most the sum of the smaller counts.
    ``extras`` are shingles that only ``a`` has, in order. Documents linked with ``a`` that share with it
    more than ``b`` does share one of the first fifth (at a threshold of 80) of their shingles outside ``b``, so
    no more are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, sizes, others, extras, counts = [], [], [], [], []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                in_both = np.isin(x, y, assume_unique=True)
                only = x[~in_both]
                counts.append(np.bincount((x >> np.uint64(58)).astype(np.int64) + 64 * ~in_both, minlength=128))
                shared.append(len(x) - len(only))
                sizes.append(len(x))
                others.append(len(y))
                least = max(1, -(-threshold_pct * len(x) // 100) - shared[-1])
                extras.append(only[: max(0, len(only) - least + 1)].view(np.int64))
            columns = [batch["a"], batch["b"], *(pa.array(v, pa.int64()) for v in (sizes, others, shared)), pa.array(counts, pa.list_(pa.int32())), pa.array(extras, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "size", "size_b", "shared", "counts", "extras"])

    return run


def _beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs ``a``, ``b`` with the ``value`` of each end as ``x`` and ``y``."""
    x = table.select(F.col("doc_id").alias("a"), F.col(value).alias("x"))
    y = table.select(F.col("doc_id").alias("b"), F.col(value).alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")


def _compared(pairs: DataFrame, docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Full comparison of pairs ``a``, ``b``, and whether they are ``linked``."""
    wanted = KeyFilter.of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    # Written down, so that no task runs the Python workers of both steps at once.
    sets = stored(docs.mapInArrow(_sets(width, wanted), "doc_id long, shingles binary"), "shingle-sets")
    compared = _beside(pairs, sets, "shingles").mapInArrow(_compare(threshold_pct), "a long, b long, size long, size_b long, shared long, counts array<int>, extras array<long>")
    return stored(compared.withColumn("linked", F.expr(f"100 * shared >= {threshold_pct} * (size + size_b - shared)")), "compared-pairs")


def _unsettled(compared: DataFrame, groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Pairs of one centre's members that lie in different components and may yet be linked.

    Two members that only share shingles of their centre are found by the centre. Others meet at a shingle
    outside it; at the first one that they share, ``left`` bounds how many more can follow.
    """
    groups = groups.select(F.col("node").alias("a"), "component")
    members = compared.join(groups, "a", "left").select("a", F.col("b").alias("centre"), "size", "shared", "counts", "extras", "linked", F.coalesce("component", "a").alias("component"))
    x, y = members.where("NOT linked").alias("x"), members.alias("y")
    apart = F.expr("x.centre = y.centre AND x.component <> y.component")
    in_both = "aggregate(zip_with({0}, {1}, (p, q) -> least(p, q)), 0, (total, n) -> total + n)"
    in_centre = in_both.format("slice(x.counts, 1, 64)", "slice(y.counts, 1, 64)")

    def may_link(most_shared: str) -> Column:
        return F.expr(f"{100 + threshold_pct} * ({most_shared}) >= {threshold_pct} * (x.size + y.size)")

    by_centre = x.join(y, apart & may_link("least(x.shared, y.shared)") & may_link(in_centre)).select("x.a", F.col("y.a").alias("b"))
    # Most edits are unlike any other, so shingles that no second member has go before the counts join in.
    places = members.select("a", "centre", F.posexplode("extras").alias("at", "shingle"))
    met = places.groupBy("centre", "shingle").agg(F.count("*").alias("n")).where("n > 1").select("centre", "shingle")
    places = places.join(met, ["centre", "shingle"], "left_semi")
    at_extras = places.join(members.drop("extras"), ["a", "centre"]).withColumn("left", F.expr("size - shared - at")).drop("at")
    x, y = at_extras.where("NOT linked").alias("x"), at_extras.alias("y")
    reach = may_link("least(x.shared, y.shared) + least(x.left, y.left)") & may_link(in_both.format("x.counts", "y.counts")) & may_link(f"{in_centre} + least(x.left, y.left)")
    by_extra = x.join(y, apart & F.expr("x.shingle = y.shingle") & reach).select("x.a", F.col("y.a").alias("b"))
    return by_centre.unionByName(by_extra).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Group documents that are linked directly or through others.

    Returns one row per distinct doc_id: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable, itself included) and ``kept``
    (it is that document). Letters A-Z compare in lower case. A null, empty or
    blank text has an empty set and is linked with nothing; rows without a
    doc_id are left out, and an empty table gives no rows. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = stored(docs.mapInArrow(_sketch(width), SKETCH).dropDuplicates(["doc_id"]), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"))
    firsts = stored(sketches.join(classes, F.col("doc_id") == F.col("first"), "left_semi"), "class-representatives")

    members = firsts.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "shared-buckets")
    members = members.join(members.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id")
    centres = members.groupBy("bucket").agg(F.min_by("doc_id", F.struct(-F.col("weight"), "doc_id")).alias("b"))
    to_centre = members.join(centres, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    to_centre = stored(to_centre, "bucket-pairs")
    compared = _compared(to_centre, docs, width, threshold_pct)
    links = compared.where("linked").select("a", "b")
    groups = connected_components(links)

    unsettled = _beside(_unsettled(compared, groups, threshold_pct), firsts, "signature").mapInArrow(_alike(threshold_pct), "a long, b long")
    more = _compared(stored(unsettled, "unsettled-pairs"), docs, width, threshold_pct).where("linked").select("a", "b")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    copies = sketches.join(classes, "content", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("node"))
    component = F.coalesce("component", "node")
    return copies.join(groups, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold_pct: int = 80) -> DataFrame:
    """The documents with one document, that of the smallest doc_id, left of each group."""
    dropped = near_duplicates(docs, width, threshold_pct).where("NOT kept").select("doc_id")
    return packed(docs).join(dropped, "doc_id", "left_anti").select("row.*")
