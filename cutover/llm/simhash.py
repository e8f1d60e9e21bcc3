"""Near-duplicate documents by SimHash, found through Golay-coded fuzzy keys.

A fingerprint has 64 bits, cut into three segments. If two fingerprints differ in at
most four bits, the two segments with the fewest differences hold at most two of them
together. So the documents share a key made of one segment's own codeword and one that
the other segment reaches by changing a bit. Pairs with an equal key are compared in
full; documents linked directly or through others form one group.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.llm.batches import id_and_text
from cutover.llm.golay import reachable
from cutover.operators.components import components
from cutover.sources.scratch import join_aggregate, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
SHORT_RUN = 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Repeated
    shingles count each time; a text with fewer words than a shingle is one shingle. A bit
    is 1 if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashed = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashed, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashed), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of each whole text as a signed long with the same bits."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(text.as_py(), shingle_words) for text in texts], np.uint64).view(np.int64))

    return of(text)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` pairs; fingerprints within four bits of each other share at least one key."""
    cut = [((prints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int32) for first, width in SEGMENTS]
    near = [reachable(words, width).astype(np.int64) for words, (_, width) in zip(cut, SEGMENTS)]
    rows, keys = [], []
    for pair, (one, other) in enumerate(combinations(near, 2)):
        found = np.sort(np.concatenate([one[:, :1] << 12 | other, one << 12 | other[:, :1]], axis=1) | pair << 24, axis=1)
        fresh = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
        rows.append(np.nonzero(fresh)[0])
        keys.append(found[fresh])
    return np.concatenate(rows), np.concatenate(keys)


def run_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within ``most`` bits of each other, one fewer than each group's size."""
    out = []
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= most
            out += [(one, other) for other in left[near]]
            reached += list(left[near])
            left = left[~near]
    return out


def links(keyed: DataFrame, most: int) -> DataFrame:
    """Links between fingerprints with an equal key that differ in at most ``most`` bits.

    Runs of equal keys are read in order. Short ones, nearly all, are compared together
    as whole arrays; a longer one yields just enough links to join its groups.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches):
        kept_keys, kept = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([kept_keys, batch.column("key").to_numpy()])
            prints = np.concatenate([kept, batch.column("print").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last run may go on
            yield found(keys[:whole], prints[:whole])
            kept_keys, kept = keys[whole:], prints[whole:]
        yield found(kept_keys, kept)

    def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        out = [pair for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]) for pair in run_links(prints[start : start + size], most)]
        ones, others = [np.array([pair[0] for pair in out], np.uint64)], [np.array([pair[1] for pair in out], np.uint64)]
        short = np.repeat(sizes <= SHORT_RUN, sizes)
        for step in range(1, SHORT_RUN):
            near = short[step:] & (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= most)
            ones.append(prints[:-step][near])
            others.append(prints[step:][near])
        arrays = [pa.array(np.concatenate(side).view(np.int64)) for side in (ones, others)]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    ordered = keyed.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the least id it is linked to.

    Fingerprints link at ``most`` differing bits or fewer, 4 at most. Equal fingerprints are
    compared once, so a group of copies of any size costs one row. Texts that are NULL or
    without words have fingerprint zero and link like any other. A NULL id has no part in
    ``component_id``, which is NULL only if a whole group has no id. An empty table gives
    no rows.
    """
    if not 0 <= most <= MAX_DISTANCE:
        raise ValueError(f"the keys hold up to {MAX_DISTANCE} differing bits, not {most}")
    prints = stored(id_and_text(docs, id_col, text_col).select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "prints")
    schema = pa.schema([("key", pa.int64()), ("print", pa.int64())])

    def keys(batches):
        for batch in batches:
            values = batch.column("print").to_numpy()
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, found = fuzzy_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(part[rows])], schema=schema)

    groups = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprints")
    joined = components(links(groups.select("print").mapInArrow(keys, "key long, print long"), most))
    linked = joined.withColumnRenamed("node", "print").join(groups, "print")
    of_linked = join_aggregate(linked, "component", component_id=F.min("least")).select("print", "component_id")
    alone = groups.join(joined.select(F.col("node").alias("print")), "print", "left_anti").select("print", F.col("least").alias("component_id"))
    return prints.join(stored(of_linked.unionByName(alone), "groups"), "print").select(  # stored, so that the rows of a hot fingerprint can be split
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
