"""Near-duplicate documents by b-bit MinHash.

The similarity of two documents is the Jaccard index of their sets of shingles
(``shingle`` consecutive words, A-Z in lower case).  Documents of at least
``percent`` similarity are linked, and linked documents form a component.

1. Each document gets 512 minima of hashed shingles.  Two bits of each make up a
   packed signature of 16 numbers; groups of four whole minima make up band keys.
2. Documents with equal shingle sets are one from here on.
3. Documents that share a band key are candidates.  Counting equal bits in packed
   signatures, and correcting for bits that agree by chance, estimates their
   similarity; candidates far below the limit go.
4. The others are confirmed on their full shingle sets.

Candidates are compared in two rounds, which spares the pairs within a group of
copies.  First, every document is compared with the smallest id of its band key.
Then, only where a key still holds several components, the documents outside the
largest one are compared with all documents of other components under that key.
That happens in tiles of bounded size, on signatures first, and on shingle sets only
for pairs that no confirmed link has joined meanwhile; only links leave a tile.

With 20 bands of 4 minima a pair at the limit of 80 % shares no key in 3 of 100,000
cases, and in far fewer at 85 %.  The estimate errs by 5 standard deviations, its
tolerance, in less than one of a million.

NULL texts and texts without words have no shingles and no links.  A text shorter
than a shingle is one shingle.  Rows with equal ids are one document with the links
of both.  Rows without an id have no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words
from tallyspark.llm.tables import stored
from tallyspark.operators.components import connected_components

MINIMA = 512
BAND_SIZE = 4
BANDS = 20
BITS = 2
#: Standard deviations that an estimate may lie below the limit.
TOLERANCE = 5
#: Documents on each side of a tile, and rows that one call handles, about.
TILE = 1024
GROUP_ROWS = 5_000

_FACTORS = words.mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = (
    "doc_id long, n_shingles long, same array<long>, bands array<long>, signature array<long>"
)


def _shingles(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of every text."""
    data, offsets = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, offsets)
    hashes = words.hash_spans(data, starts, ends, fold_case=True)
    windows = words.hash_windows(hashes, length)
    for at, to in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if to - at >= length:
            yield np.unique(windows[at : to - length + 1])
        elif to > at:
            # the number of words is the seed: no such text equals a shingle
            yield words.hash_windows(hashes[at:to], to - at, seed=to - at)
        else:
            yield windows[:0]


def _sign(shingles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identity (two numbers), band keys and packed signatures of non-empty sets."""
    sizes = np.array([len(s) for s in shingles])
    begins = np.cumsum(sizes) - sizes
    flat = np.concatenate(shingles)
    same = np.stack(
        [np.add.reduceat(words.mix(flat + np.uint64(k)), begins) for k in (1, 2)], axis=1
    )
    minima = np.empty((len(shingles), MINIMA), np.uint64)
    for k, factor in enumerate(_FACTORS):
        minima[:, k] = np.minimum.reduceat(flat * factor, begins)
    minima = words.mix(minima)
    bands = np.zeros((len(shingles), BANDS), np.uint64)
    for k in range(BAND_SIZE):
        bands = words.mix(bands + minima[:, k : BANDS * BAND_SIZE : BAND_SIZE] + np.uint64(k))
    bands = words.mix(bands + np.arange(BANDS, dtype=np.uint64))
    per_number = 64 // BITS
    low = (minima & np.uint64((1 << BITS) - 1)).reshape(len(shingles), -1, per_number)
    places = np.arange(per_number, dtype=np.uint64) * np.uint64(BITS)
    return same, bands, (low << places).sum(axis=2, dtype=np.uint64)


def _lists(matrix: np.ndarray) -> pa.Array:
    flat = pa.array(matrix.view(np.int64).ravel())
    return pa.FixedSizeListArray.from_arrays(flat, matrix.shape[1]).cast(pa.list_(pa.int64()))


def sign_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, identity, band keys and signature of each document's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                sets = list(_shingles(part["text"], shingle))
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), *map(_lists, _sign(filled))],
                    ["doc_id", "n_shingles", "same", "bands", "signature"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sign, _SIGNATURE)


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of signatures as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().view(np.uint64).reshape(len(column), -1)


class _Estimate:
    """Whether two documents may reach the limit, by sizes and signatures."""

    def __init__(self, percent: int):
        limit, chance = percent / 100, 2.0**-BITS
        # bits of different minima still agree by chance
        agreeing = limit + (1 - limit) * chance
        slack = TOLERANCE * (agreeing * (1 - agreeing) / MINIMA) ** 0.5
        self.percent = percent
        self.most_differing = int(MINIMA * (1 - agreeing + slack))
        self.lowest = np.uint64(sum(1 << at for at in range(0, 64, BITS)))

    def differing(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many minima differ in their kept bits; broadcasts like arithmetic."""
        total = np.int16(0)
        for k in range(one.shape[-1]):
            apart = one[..., k] ^ other[..., k]
            apart |= apart >> np.uint64(1)
            total = total + np.bitwise_count(apart & self.lowest).astype(np.int16)
        return total

    def sizes_fit(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.minimum(one, other) * 100 >= np.maximum(one, other) * self.percent


def _similar(one: pa.Scalar, other: pa.Scalar, percent: int) -> bool:
    """Whether two full shingle sets (sorted, as bytes) are similar enough."""
    both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other)])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(id, shingles): the full shingle sets of the documents in ``wanted``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                sets = [s.tobytes() for s in _shingles(part["text"], shingle)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"]
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    needed = stored(wanted.select("doc_id").distinct(), "candidates")
    found = texts.join(needed, "doc_id").select("doc_id", "text")
    return stored(found.mapInArrow(gather, "id long, shingles binary"), "shingle-sets")


def confirm(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch["one"], batch["other"], strict=True)
            keep = [_similar(one, other, percent) for one, other in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a long, b long")


def group_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per document: the smallest id
    that can be reached over links, its own included."""
    signed = stored(sign_documents(docs, shingle), "signatures")
    with_set = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        with_set.groupBy("same").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        ),
        "shingle-classes",
    )
    keys = classes.select(F.explode("bands").alias("key"), "doc_id")
    shared = (
        keys.groupBy("key")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .where("least <> most")
        .select("key", "least")
    )
    members = stored(keys.join(shared, "key"), "band-members")
    light = classes.select("doc_id", "n_shingles", "signature")

    to_least = members.where("least <> doc_id").select(
        F.col("least").alias("a"), F.col("doc_id").alias("b")
    )
    near = stored(_promising(to_least.distinct(), light, percent), "candidate-pairs")
    links = stored(confirm(near, docs, shingle, percent), "confirmed")
    mixed = _mixed_keys(members, light, connected_components(links))
    across = _links_across(mixed, docs, shingle, percent)
    links = links.union(across)
    return _label(signed, classes, links)


def _promising(pairs: DataFrame, light: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and signatures allow the similarity."""
    estimate = _Estimate(percent)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = estimate.differing(_numbers(batch["one"]), _numbers(batch["other"]))
            fit = estimate.sizes_fit(batch["n_one"].to_numpy(), batch["n_other"].to_numpy())
            keep = fit & (differing <= estimate.most_differing)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    one = light.toDF("a", "n_one", "one")
    other = light.toDF("b", "n_other", "other")
    return pairs.join(one, "a").join(other, "b").mapInArrow(select, "a long, b long")


def _mixed_keys(members: DataFrame, light: DataFrame, components: DataFrame) -> DataFrame:
    """The members of keys with several components: ``outside`` tells those that are
    not in the key's largest, ``tiles`` into how many parts the key is dealt."""
    placed = members.join(components, members["doc_id"] == components["id"], "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = (
        sizes.groupBy("key")
        .agg(
            F.max(F.struct("n", "component")).alias("top"),
            F.count("*").alias("parts"),
            F.ceil(F.sum("n") / TILE).alias("tiles"),
        )
        .where("parts > 1")
        .select("key", F.col("top.component").alias("largest"), "tiles")
    )
    return stored(
        placed.join(mixed, "key")
        .join(light, "doc_id")
        .withColumn("outside", F.col("component") != F.col("largest"))
        .drop("largest"),
        "mixed-keys",
    )


def _in_tiles(mixed: DataFrame) -> DataFrame:
    """Every outside document meets every member of its key in one tile.  Tiles are
    dealt into groups of about ``GROUP_ROWS`` rows."""
    # each document is in every tile of its row, one outside also in those of its column
    in_tiles = F.col("tiles") * F.when(F.col("outside"), 2).otherwise(1)
    groups = (mixed.agg(F.sum(in_tiles).alias("n")).first()["n"] or 0) // GROUP_ROWS + 1
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1).cast("array<long>"))
    asked = mixed.where("outside").withColumn("x", own).withColumn("y", every)
    others = mixed.withColumn("y", own).withColumn("x", every)
    rows = asked.withColumn("asked", F.lit(True)).unionByName(others.withColumn("asked", F.lit(False)))
    return rows.drop("tiles", "outside").withColumn(
        "group", F.pmod(F.xxhash64("key", "x", "y"), F.lit(groups))
    )


def _near_pairs(table: pa.Table, estimate: _Estimate) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of promising pairs in different components, tile by tile, the nearest
    first."""
    keys = [table[name].to_numpy() for name in ("asked", "y", "x", "key")]
    order = np.lexsort(keys)
    new = np.zeros(len(order) + 1, bool)
    new[[0, -1]] = True
    for key in keys[1:]:
        new[1:-1] |= key[order][1:] != key[order][:-1]
    signatures, sizes = _numbers(table["signature"]), table["n_shingles"].to_numpy()
    component, asked = table["component"].to_numpy(), keys[0]
    borders = np.flatnonzero(new).tolist()
    for at, to in zip(borders[:-1], borders[1:], strict=True):
        rows = order[at:to]
        one, other = rows[asked[rows]], rows[~asked[rows]]
        differing = estimate.differing(signatures[one][:, None], signatures[other][None])
        near = (differing <= estimate.most_differing) & (component[one][:, None] != component[other])
        near &= estimate.sizes_fit(sizes[one][:, None], sizes[other])
        x, y = np.nonzero(near)
        closest = np.argsort(differing[x, y], kind="stable")
        yield one[x[closest]], other[y[closest]]


def _links_across(mixed: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between components, enough to join all that are linked."""
    estimate = _Estimate(percent)

    def involved(table: pa.Table) -> pa.Table:
        rows = [np.concatenate(pair) for pair in _near_pairs(table, estimate)]
        rows = np.unique(np.concatenate([np.zeros(0, np.int64), *rows]))
        return table.select(["key", "doc_id"]).take(pa.array(rows))

    def link(table: pa.Table) -> pa.Table:
        ids, sets = table["doc_id"].to_numpy(), table["shingles"].combine_chunks()
        above = {c: c for c in table["component"].to_pylist()}
        component, found = table["component"].to_numpy(), []

        def top(c: int) -> int:
            while above[c] != c:
                above[c] = above[above[c]]
                c = above[c]
            return c

        for one, other in _near_pairs(table, estimate):
            for x, y in zip(one.tolist(), other.tolist(), strict=True):
                a, b = top(int(component[x])), top(int(component[y]))
                if a != b and _similar(sets[x], sets[y], percent):
                    above[max(a, b)] = min(a, b)
                    found.append((int(ids[x]), int(ids[y])))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    near = stored(
        _in_tiles(mixed).groupBy("group").applyInArrow(involved, "key long, doc_id long").distinct(),
        "promising",
    )
    sets = shingle_sets(docs, near, shingle).withColumnRenamed("id", "doc_id")
    rows = stored(mixed.join(near, ["key", "doc_id"]).join(sets, "doc_id"), "promising-sets")
    return _in_tiles(rows).groupBy("group").applyInArrow(link, "a long, b long")


def _label(signed: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links)
    labels = classes.join(components, classes["doc_id"] == components["id"], "left").select(
        "same", F.coalesce("component", "doc_id").alias("component_id")
    )
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("same"))
    return (
        signed.select("doc_id", "n_shingles", own.alias("same"))
        .join(labels, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def remove_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, less all but one row of each component.

    The row with the smallest id stays, one without an id only if none has any.  Here
    every row is a document of its own, also where ids are repeated or missing.
    """
    rows = stored(
        docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")),
        "numbered-documents",
    )
    texts = rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))
    groups = stored(
        group_duplicates(texts, shingle, percent)
        .where("n_shingles > 0")
        .select(F.col("doc_id").alias("row"), "component_id"),
        "duplicate-groups",
    )
    doc_id = F.col("document.doc_id")
    order = rows.select("row", F.struct(doc_id.isNull(), doc_id, "row").alias("order"))
    first = groups.join(order, "row").groupBy("component_id").agg(F.min("order")["row"].alias("row"))
    copies = stored(groups.join(first, "row", "left_anti").select("row"), "removed-copies")
    return rows.join(copies, "row", "left_anti").select("document.*")
