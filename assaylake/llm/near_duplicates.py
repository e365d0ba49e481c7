"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.components import connected_components
from assaylake.llm.storage import stored
from assaylake.llm.words import mixed, shingles, slices, words_of

#: The forest: ORDERS sorted orders, each by DEPTH MinHash values of two bytes.
ORDERS, DEPTH = 16, 8
#: Neighbours in an order are candidates from this many equal leading values on.
LEAST_DEPTH = 4
#: How many following rows of an order each document is compared with once the dense groups are linked.
REACH = 32
#: Standard deviations of the signature's estimate that a pair may lie below the threshold.
SLACK = 4.5
#: Parts of the hash range; a signature keeps four bits of a set's least hash in each.
BINS = 512
#: A signature: MinHash values, the bins (two a byte, zero if empty) and the number of shingles.
SIGNATURE = np.dtype([("least", ">u2", ORDERS * DEPTH), ("bins", "u1", BINS // 2), ("size", "<u4")])
#: What a document keeps of its hub's signature: in which bins both are equal, and the hub's number of shingles.
HUB_BINS = np.dtype([("same", "u1", BINS // 8), ("size", "<u4")])

_FACTORS = np.random.default_rng(20240101).integers(0, 1 << 63, ORDERS * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(column: pa.Array, words_per_shingle: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each slice of a text column: its first row and each text's sorted distinct shingles."""
    for first, part in slices(column):
        text, found = shingles(words_of(part), words_per_shingle)
        cuts = np.searchsorted(text, np.arange(len(part) + 1))
        yield first, [np.unique(found[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set; sets are sorted and not empty."""
    values, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    least = np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS], axis=1)
    at = np.repeat(np.arange(len(sets)) * BINS, sizes) + (values >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    bins = np.zeros(len(sets) * BINS, np.uint8)
    bins[at[first]] = (values[first] & np.uint64(0xFFFF)) % np.uint64(15) + np.uint64(1)
    made = np.zeros(len(sets), SIGNATURE)
    made["least"], made["size"] = mixed(least) >> np.uint64(48), sizes
    made["bins"] = (bins[::2] << 4 | bins[1::2]).reshape(len(sets), -1)
    return made


def _read_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), SIGNATURE)


def _allowed(differ: np.ndarray, filled: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with ``sizes`` shingles together may overlap by ``percent`` if ``differ`` of ``filled`` bins differ.

    Every bin that differs stands for a shingle that only one of the sets has, and linked sets have few of these.
    That bound is exact, and sharp for sets that fill few bins. Long sets fill all of them, and then the share of
    bins that differ estimates the overlap.
    """
    share = percent / 100
    apart = sizes * (1 - share) / (1 + share)
    likely = filled * (1 - share) + SLACK * np.sqrt(filled * share * (1 - share))
    return differ <= np.minimum(apart, likely) + 1e-6


def _in_use(bins: np.ndarray) -> np.ndarray:
    """For each row of packed bins, which of its BINS are not zero."""
    return np.stack([(bins & 0xF0) != 0, (bins & 0x0F) != 0], 2).reshape(len(bins), BINS)


def _may_link(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bins of each pair of signatures leave room for an overlap of ``percent``."""
    differ, filled = (_in_use(bins).sum(1) for bins in (left["bins"] ^ right["bins"], left["bins"] | right["bins"]))
    return _allowed(differ, filled, left["size"].astype(np.int64) + right["size"], percent)


def _may_link_hub(sign: np.ndarray, met: np.ndarray, hub: np.ndarray, percent: int) -> np.ndarray:
    """Whether documents may overlap by ``percent`` with the hubs of the documents they met.

    Where the met document equals its hub, a bin that differs from the one differs from the other. The remaining bins
    count as filled and equal, so no pair is ruled out that the hub's whole signature would allow.
    """
    same = np.unpackbits(hub["same"], axis=1).astype(bool)
    differ = (_in_use(sign["bins"] ^ met["bins"]) & same).sum(1)
    filled = (_in_use(sign["bins"] | met["bins"]) | ~same).sum(1)
    return _allowed(differ, filled, sign["size"].astype(np.int64) + hub["size"], percent)


def shingle_signatures(docs: DataFrame, words_per_shingle: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_key`` and ``signature``, the last two null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column("text"), words_per_shingle):
                full = [s for s in sets if len(s)]
                made = iter(_signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(made).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature binary"
    )


def crowded(signatures: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``signature`` that share LEAST_DEPTH leading values with another in one of the orders.

    No other row can be part of a candidate pair. Each order is range-partitioned and sorted, so a region of any
    density spreads over tasks; the ends of a partition are kept, as their neighbours may be in the next one.
    """
    width = 2 * DEPTH
    leads = signatures.select(
        "id",
        F.explode(
            F.array(*(F.struct(F.lit(k).alias("tree"), F.substring("signature", k * width + 1, 2 * LEAST_DEPTH).alias("lead")) for k in range(ORDERS)))
        ).alias("at"),
    ).select("at.tree", "at.lead", "id")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, ids = batch.column("tree").to_numpy(), batch.column("id").to_numpy()
            lead = np.frombuffer(b"".join(batch.column("lead").to_pylist()), np.uint64)
            same = np.concatenate([[True], (tree[1:] == tree[:-1]) & (lead[1:] == lead[:-1]), [True]])[: len(ids) + 1]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(ids[same[:-1] | same[1:]]))], names=["id"])

    keys = ["tree", "lead", "id"]
    ids = leads.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(shared, "id long").distinct()
    return signatures.join(ids, "id", "left_semi")


def forest_candidates(members: DataFrame, reach: int, alike: int, related: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` from different components that stand close together in one of the forest's sorted orders.

    ``members`` has ``id``, ``signature``, ``component``, ``hub`` and ``hub_bins`` (null for its own hub), and may have
    ``trees``, the only orders in which to look for its neighbours. Order k sorts by the signature from its k-th
    part on, so documents that agree in one part are told apart by the next ones. A document meets ``reach`` rows
    before and after it, and as many with each run of one component reduced to its ends, so that a large group
    doesn't part others. Signatures are compared on the spot: ``shared`` counts the equal values of a pair with
    ``alike`` or more whose bins allow an overlap of ``percent``. With ``related`` or more, each is also paired with
    the other's hub if the bins known of it allow that overlap, and ``shared`` is null.
    """
    width, whole = 2 * DEPTH, 2 * DEPTH * ORDERS
    trees = F.col("trees") if "trees" in members.columns else F.sequence(F.lit(0), F.lit(ORDERS - 1))
    carried = ["id", "component", "hub", "hub_bins"]
    turned = F.concat(
        F.expr(f"substring(signature, tree * {width} + 1, {whole} - tree * {width})"),
        F.expr(f"substring(signature, 1, tree * {width})"),
        F.expr(f"substring(signature, {whole + 1})"),
    )
    rows = members.select(*carried, "signature", F.explode(trees).alias("tree")).select("tree", turned.alias("sign"), *carried)
    keys = ["tree", "sign", "id"]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Columns of `at`: tree, id, component, hub.
        at, sign, hub = np.zeros((0, 4), np.int64), np.zeros(0, SIGNATURE), np.zeros(0, HUB_BINS)
        for batch in batches:
            kept = len(at)
            at = np.concatenate([at, np.stack([batch.column(c).to_numpy() for c in ("tree", "id", "component", "hub")], 1)])
            sign = np.concatenate([sign, _read_signatures(batch.column("sign"))])
            known = b"".join(pc.fill_null(batch.column("hub_bins"), bytes(HUB_BINS.itemsize)).to_pylist())
            hub = np.concatenate([hub, np.frombuffer(known, HUB_BINS)])
            least = sign["least"]
            lead = least[:, :LEAST_DEPTH]
            differs = np.concatenate([[True], (at[1:, [0, 2]] != at[:-1, [0, 2]]).any(1) | (lead[1:] != lead[:-1]).any(1), [True]])
            every, ends = np.arange(len(at)), np.flatnonzero(differs[:-1] | differs[1:])
            found = [np.zeros((0, 3), np.int64)]
            for line in (every, ends) if len(ends) < len(at) else (every,):
                for step in range(1, reach + 1):
                    later, earlier = line[step:], line[:-step]
                    new = later >= kept
                    later, earlier = later[new], earlier[new]
                    near = (at[later, 0] == at[earlier, 0]) & (least[later, :LEAST_DEPTH] == least[earlier, :LEAST_DEPTH]).all(1)
                    if not near.any():
                        break
                    near &= at[later, 2] != at[earlier, 2]
                    later, earlier = later[near], earlier[near]
                    shared = (least[later] == least[earlier]).sum(1)
                    direct = (shared >= alike) & _may_link(sign[later], sign[earlier], percent)
                    found.append(np.stack([at[later, 1], at[earlier, 1], shared], 1)[direct])
                    for x, y in ((later, earlier), (earlier, later)):
                        by_hub = (shared >= related) & (at[y, 3] != at[y, 1])
                        x, y = x[by_hub], y[by_hub]
                        allowed = _may_link_hub(sign[x], sign[y], hub[y], percent)
                        found.append(np.stack([at[x, 1], at[y, 3], np.full(len(x), -1)], 1)[allowed])
            pairs = np.concatenate(found)
            pairs = np.unique(np.concatenate([np.sort(pairs[:, :2], axis=1), pairs[:, 2:]], 1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2], mask=pairs[:, 2] < 0)], names=["a", "b", "shared"]
            )
            last = np.union1d(every[-reach:], ends[-reach:])
            at, sign, hub = at[last], sign[last], hub[last]

    found = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(neighbours, "a long, b long, shared long")
    return found.groupBy("a", "b").agg(F.max("shared").alias("shared"))


def _with_signatures(pairs: DataFrame, members: DataFrame, alike: int, percent: int) -> DataFrame:
    """Pairs whose signatures have ``alike`` or more equal values, their number as ``shared``, and bins that allow ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_read_signatures(batch.column(c)) for c in ("sign_a", "sign_b"))
            shared = (left["least"] == right["least"]).sum(1)
            full = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64())], names=["a", "b", "shared"])
            yield full.filter(pa.array((shared >= alike) & _may_link(left, right, percent)))

    return (
        pairs.select("a", "b")
        .join(members.select(F.col("id").alias("a"), F.col("signature").alias("sign_a")), "a")
        .join(members.select(F.col("id").alias("b"), F.col("signature").alias("sign_b")), "b")
        .mapInArrow(run, "a long, b long, shared long")
    )


def _full_sets(docs: DataFrame, pairs: DataFrame, words_per_shingle: int) -> DataFrame:
    """The whole shingle sets of the documents in ``pairs``; texts of all others are read but not moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column("text"), words_per_shingle):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["id", "shingles"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared_documents")
    return stored(texts.join(wanted, "id", "left_semi").mapInArrow(run, "id long, shingles binary"), "shingle_sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, words_per_shingle: int) -> DataFrame:
    """Pairs whose full shingle sets share at least ``percent`` of their union."""
    sets = _full_sets(docs, pairs, words_per_shingle)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                left, right = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .mapInArrow(linked, "a long, b long")
    )


def _most_alike(pairs: DataFrame, parts: int) -> DataFrame:
    """For each document the pair with the most shared values in each of ``parts`` random parts of its partners."""
    ends = pairs.select("a", "b", "shared", F.explode(F.array("a", "b")).alias("id"))
    part = F.pmod(F.xxhash64(F.when(F.col("id") == F.col("a"), F.col("b")).otherwise(F.col("a"))), F.lit(parts)).alias("part")
    best = F.max_by(F.struct("a", "b"), F.struct("shared", F.xxhash64("a", "b"))).alias("pair")
    return ends.groupBy("id", part).agg(best).select("pair.*").distinct()


def _hubs(links: DataFrame) -> DataFrame:
    """For each linked ``id`` the document with the most links among itself and those it is linked to, as ``hub``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("degree"))
    around = both.unionByName(degree.select(F.col("b").alias("a"), "b"))
    return around.join(degree, "b").groupBy(F.col("a").alias("id")).agg(F.max_by("b", F.struct("degree", "b")).alias("hub"))


def _with_hub_bins(hubs: DataFrame, members: DataFrame) -> DataFrame:
    """``id``, ``hub`` and ``hub_bins`` of each document whose hub is another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (_read_signatures(batch.column(c)) for c in ("signature", "sign_hub"))
            made = np.zeros(len(own), HUB_BINS)
            made["same"], made["size"] = np.packbits(~_in_use(own["bins"] ^ other["bins"]), axis=1), other["size"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hub"), pa.array([m.tobytes() for m in made], pa.binary())], names=["id", "hub", "hub_bins"]
            )

    return (
        hubs.where("id <> hub")
        .join(members.select("id", "signature"), "id")
        .join(members.select(F.col("id").alias("hub"), F.col("signature").alias("sign_hub")), "hub")
        .mapInArrow(run, "id long, hub long, hub_bins binary")
    )


def _regions(members: DataFrame) -> DataFrame:
    """``id``, ``tree``, ``region`` and its number of documents ``n``, for regions of more than one.

    Documents that agree in the leading values of an order form a region. All candidate pairs lie within one.
    """
    width = 2 * DEPTH
    leads = [
        F.struct(F.lit(k).alias("tree"), F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, 2 * LEAST_DEPTH)).alias("region"))
        for k in range(ORDERS)
    ]
    regions = members.select("id", F.explode(F.array(*leads)).alias("at")).select("id", "at.*")
    return regions.join(regions.groupBy("region").agg(F.count("*").alias("n")).where("n > 1"), "region")


def _undecided(regions: DataFrame, groups: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """The rows of regions whose documents are not all in one component yet.

    ``changed`` tells whether one of these components was made by the links ``new``. The others hold the same
    candidates as before these links.
    """
    known = regions.select("id", "tree", "region").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    if new is None:
        known = known.withColumn("changed", F.lit(True))
    else:
        made = groups.join(new.select(F.col("a").alias("id")), "id", "left_semi").select("component").distinct()
        known = known.join(made.withColumn("changed", F.lit(True)), "component", "left")
    mixed = known.groupBy("region").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.coalesce(F.max("changed"), F.lit(False)).alias("changed")
    )
    return regions.select("id", "tree", "region").join(mixed.where("least < most").select("region", "changed"), "region")


def _representatives(crowds: DataFrame) -> DataFrame:
    """A pair for each document with the representative that most of its regions share.

    A region's representative is the document whose own regions hold the most documents: of copies edited in
    different places that is their original, which all of them resemble more than each other. So a group of any
    density needs one comparison a document.
    """
    rank = crowds.groupBy("id").agg(F.sum("n").alias("rank"))
    # Sent back by region as one row each, not as pairs of its documents.
    chosen = crowds.join(rank, "id").groupBy("region").agg(F.max_by("id", F.struct("rank", "id")).alias("chosen"))
    common = crowds.join(chosen, "region").where("id <> chosen").groupBy("id", "chosen").count()
    best = common.groupBy("id").agg(F.max_by("chosen", F.struct("count", "chosen")).alias("chosen"))
    return best.select(F.least("id", "chosen").alias("a"), F.greatest("id", "chosen").alias("b")).distinct()


def _linked_groups(members: DataFrame, docs: DataFrame, percent: int, words_per_shingle: int) -> DataFrame:
    """``id`` and ``component`` of all members that are linked to another.

    First each document is compared with the representative of its regions, which links most of a dense group. Then
    a round looks for pairs between the components found so far and confirms each document's most promising ones. The
    rounds after it look further and confirm all, until they find no new link. Each round only looks where documents
    of different components meet, and the last ones only where new links changed something. So a dense group is linked by few
    comparisons, and none is given up. Copies edited in different places can all match their
    original and not each other: such a copy also tries the hubs of the copies that it meets. Overlap obeys the
    triangle inequality, so two that match the same original by a share s overlap by 2s - 1 or more.
    """

    def least(share: float) -> int:
        values = ORDERS * DEPTH
        return int(values * (share - SLACK * (max(share, 0) * (1 - share) / values) ** 0.5))

    alike, related = least(percent / 100), least(max(2 * percent / 100 - 1, 0))
    regions = stored(_regions(members), "regions")
    tried = stored(_with_signatures(_representatives(regions), members, alike, percent).select("a", "b"), "representatives")
    links = stored(_confirmed(tried, docs, percent, words_per_shingle), "set_links")
    groups, width, latest = connected_components(links), REACH // 4, None
    while True:
        regions = stored(_undecided(regions, groups, latest), "undecided_regions")
        trees = stored(regions.where("changed").groupBy("id").agg(F.collect_set("tree").alias("trees")), "undecided")
        if trees.isEmpty():
            return groups
        hubs = _with_hub_bins(_hubs(links).join(trees, "id", "left_semi"), members)
        known = members.join(trees, "id").join(groups, "id", "left").join(hubs, "id", "left")
        known = known.select("id", "signature", "trees", F.coalesce("component", "id").alias("component"), F.coalesce("hub", "id").alias("hub"), "hub_bins")
        near = stored(forest_candidates(known, width, alike, related, percent).join(tried, ["a", "b"], "left_anti"), "near_pairs")
        by_hub = _with_signatures(near.where("shared is null"), members, alike, percent)
        likely = stored(near.where("shared is not null").unionByName(by_hub), "likely_pairs")
        chosen = likely.select("a", "b") if width == REACH else stored(_most_alike(likely, width), "chosen_pairs")
        new = stored(_confirmed(chosen, docs, percent, words_per_shingle), "set_links")
        if not new.isEmpty():
            links = links.unionByName(new)
            groups = connected_components(groups.toDF("a", "b").unionByName(new))
        elif width == REACH:
            return groups
        # After a round that went as far and confirmed all, only what its links changed can give new pairs.
        latest = new if width == REACH else None
        tried, width = tried.unionByName(chosen), REACH


def near_duplicate_groups(docs: DataFrame, percent: int = 85, words_per_shingle: int = 5) -> DataFrame:
    """Group documents whose word shingle sets overlap by ``percent`` or more, directly or through others.

    ``docs`` needs ``doc_id`` (unique integers) and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (whether it is that id). Words are runs of non-space characters, A-Z lower-cased; a text
    with fewer words than a shingle is one shingle. A null, empty or blank text has no shingles and
    stands alone, and so does one without an id. Equal sets count once in the search, however many documents hold them. An empty
    table gives an empty result.
    """
    signed = stored(shingle_signatures(docs, words_per_shingle), "signatures")
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "signature").agg(F.min("doc_id").alias("id")), "set_classes"
    )
    members = stored(crowded(classes.select("id", "signature")), "set_members")
    groups = _linked_groups(members, docs, percent, words_per_shingle)
    found = classes.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return (
        signed.join(found, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
