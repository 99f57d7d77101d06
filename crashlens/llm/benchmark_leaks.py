"""Find benchmark items in documents, also when some words were edited.

The CGK embedding reads a word sequence by a random walk: at each step it
notes the current word, and a random bit that depends on the step and the word
decides whether to move on. After an edit, the walks over two versions soon fall into
step again, so few edits give a small Hamming distance. Sampling some of the noted words
gives a key that edited versions often share. Walks are repeated, each started at every word of every
item, until ``RECALL`` of the shortest items share a key with a copy that has as many edits as allowed.

Keys are taken at every word of the documents. Those that a fixed-size filter
of the item keys lets through mark a region, which joins the items on the
full keys, and the best alignment of the item within the region gives the exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.key_filter import KeyFilter
from crashlens.llm.tables import packed, stored
from crashlens.llm.words import mix, span_hashes, word_blocks

MAX_WALKS, STEPS, SAMPLED = 32, 16, 7
#: Share of edited items to be found, and made-up items that it is measured on.
RECALL, TRIALS = 0.97, 1000
#: Shorter items count only without edits, as edited ones occur in ordinary prose by chance.
MIN_ITEM_WORDS = 13
_RNG = np.random.Generator(np.random.PCG64(11))
_COINS = _RNG.integers(0, 2**63, (MAX_WALKS, STEPS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLES = [set(_RNG.choice(STEPS - 1, SAMPLED - 1, replace=False).tolist()) | {STEPS - 1} for _ in range(MAX_WALKS)]


def walk_keys(words: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the walk from each word, and the last word it reached (the length if it ran over the end)."""
    at = np.arange(len(words))
    padded = np.append(words, np.zeros(STEPS, np.uint64))
    keys = np.full(len(words), walk + 1, np.uint64)
    for step in range(STEPS):
        now = padded[at]
        if step in _SAMPLES[walk]:
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + now
        if step < STEPS - 1:
            at += ((now * _COINS[walk, step]) >> np.uint64(63)).astype(np.int64)
    return mix(keys), np.minimum(at, len(words))


def walks_needed(max_edits_pct: int) -> int:
    """Number of walks that find ``RECALL`` of the shortest items after ``max_edits_pct`` percent random edits."""
    rng = np.random.Generator(np.random.PCG64(5))
    items = rng.integers(0, 2**63, (TRIALS, MIN_ITEM_WORDS), dtype=np.uint64)
    copies: list[int] = []
    for item in items.tolist():
        for _ in range(MIN_ITEM_WORDS * max_edits_pct // 100):
            at, kind = int(rng.integers(len(item))), int(rng.integers(3))
            item[at : at + (kind > 0)] = [] if kind == 1 else [int(rng.integers(2**63))]
            if not item:
                break
        copies += [*item, *rng.integers(0, 2**63, STEPS).tolist()]
    found, text = np.zeros(TRIALS, bool), np.array(copies, np.uint64)
    item_of = np.arange(items.size) // MIN_ITEM_WORDS
    for walk in range(MAX_WALKS):
        keys, reached = walk_keys(items.ravel(), walk)
        inside = reached < (item_of + 1) * MIN_ITEM_WORDS
        found[item_of[inside & np.isin(keys, walk_keys(text, walk)[0])]] = True
        if found.mean() >= RECALL:
            return walk + 1
    return MAX_WALKS


def sequence_keys(words: np.ndarray, length: int) -> np.ndarray:
    """Key of each run of ``length`` words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return mix(span_hashes(words, starts, starts + length) + np.uint64(length))


def _item_keys(walks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"], lower=True):
                for item, begin, end in zip(batch["item_id"][words.rows].to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    if end > begin:
                        hashes = words.hashes[begin:end]
                        if len(hashes) < MIN_ITEM_WORDS:
                            keys = [sequence_keys(hashes, len(hashes))]
                        else:
                            keys = [k[reached < len(hashes)] for k, reached in (walk_keys(hashes, w) for w in range(walks))]
                        keys = np.unique(np.concatenate(keys)).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([item], pa.int64()), pa.array([hashes.tobytes()], pa.binary()), pa.array([keys], pa.list_(pa.int64()))],
                            names=["item_id", "words", "keys"],
                        )

    return run


def _regions(known: KeyFilter, margin: int, walks: int, short: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"], lower=True):
                keys = [walk_keys(words.hashes, w)[0] for w in range(walks)] + [sequence_keys(words.hashes, n) for n in short]
                hits = [np.flatnonzero(known.may_hold(k)) for k in keys]
                at = np.concatenate(hits)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, found = at[order], np.concatenate([k[h] for k, h in zip(keys, hits, strict=True)])[order]
                text = np.searchsorted(words.first, at, "right") - 1
                begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (np.diff(at) > margin)]))
                ids = batch["doc_id"][words.rows].take(pa.array(text[begins]))
                starts, regions, lists = [], [], []
                for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(at)], strict=True):
                    low, high = words.first[text[begin]], words.first[text[begin] + 1]
                    start = max(low, at[begin] - margin)
                    starts.append(start - low)
                    regions.append(words.hashes[start : min(high, at[end - 1] + margin)].tobytes())
                    lists.append(np.unique(found[begin:end]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(starts, pa.int64()), pa.array(regions, pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
                    names=["doc_id", "region_start", "region", "keys"],
                )

    return run


def best_alignment(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn the item into some part of the region, and where that part ends."""
    costs, steps = np.zeros(len(region) + 1, np.int64), np.arange(len(region) + 1)
    for n, word in enumerate(item.tolist(), 1):
        moved = np.minimum(costs[1:] + 1, costs[:-1] + (region != np.uint64(word)))
        costs = np.minimum.accumulate(np.concatenate([[n], moved]) - steps) + steps
    end = int(costs.argmin())
    return int(costs[end]), end


def _verify(max_edits_pct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, ends, lengths = [], [], []
            for item, region in zip(batch["words"], batch["region"], strict=True):
                item = np.frombuffer(item.as_buffer(), np.uint64)
                found, end = best_alignment(item, np.frombuffer(region.as_buffer(), np.uint64))
                edits.append(found)
                ends.append(end)
                lengths.append(len(item))
            stop = batch["region_start"].to_numpy() + np.array(ends, np.int64)
            out = pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(stop), pa.array(edits, pa.int64()), pa.array(lengths, pa.int64())],
                names=["doc_id", "item_id", "stop", "edits", "item_words"],
            )
            allowed = np.where(np.array(lengths) < MIN_ITEM_WORDS, 0, max_edits_pct * np.array(lengths, np.int64))
            yield out.filter(pa.array(100 * np.array(edits, np.int64) <= allowed))

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits_pct: int = 25) -> DataFrame:
    """Documents that hold a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``stop`` (number of
    words up to the end of the passage), ``edits`` (words inserted, deleted or replaced, for the
    closest passage) and ``item_words``. Letters A-Z compare in lower case. At most ``max_edits_pct``
    edits per 100 words of the item count as a leak, and none in items under ``MIN_ITEM_WORDS`` words.
    Null and empty texts match nothing, nor do rows without an id. Repeated rows give one match.
    Empty tables give no rows; other columns are ignored.
    """
    walks = walks_needed(max_edits_pct)
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL").mapInArrow(_item_keys(walks), "item_id long, words binary, keys array<long>")
    items = stored(items, "benchmark-items")
    longest = items.agg(F.max(F.length("words"))).first()[0] or 0
    short = [r.n for r in items.select((F.length("words") / 8).cast("int").alias("n")).where(F.col("n") < MIN_ITEM_WORDS).distinct().collect()]
    item_keys = items.select("item_id", F.explode("keys").alias("key"))
    scan = _regions(KeyFilter.of(item_keys.select("key")), margin=longest // 8 * 5 // 4 + 1, walks=walks, short=short)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    regions = stored(docs.mapInArrow(scan, "doc_id long, region_start long, region binary, keys array<long>"), "leak-regions")
    pairs = regions.select("doc_id", "region_start", F.explode("keys").alias("key")).join(item_keys, "key").select("doc_id", "region_start", "item_id").distinct()
    pairs = pairs.join(regions.drop("keys"), ["doc_id", "region_start"]).join(items.drop("keys"), "item_id")
    found = pairs.mapInArrow(_verify(max_edits_pct), "doc_id long, item_id long, stop long, edits long, item_words long")
    closest = F.min_by(F.struct("stop", "edits", "item_words"), F.struct("edits", "stop"))
    return found.groupBy("doc_id", "item_id").agg(closest.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, max_edits_pct: int = 25) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark, max_edits_pct).select("doc_id").distinct()
    return packed(docs).join(leaks, "doc_id", "left_anti").select("row.*")
