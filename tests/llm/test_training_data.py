"""Training-data operators on small made-up rows, against brute force or a round trip."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylake.llm import benchmark_leaks, embedding_links, licenses, lines, near_duplicates, packing, quality, shards, toxicity, warc
from assaylake.llm.components import connected_components
from assaylake.llm.labelled import training_texts

# Made up for the tests: nulls, blanks, ties, copies, near copies and a long text.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "  \n ", "one two", "one two", BASE, BASE, BASE.replace("word30", "other"), BASE + "\n" + "x y z " * 3000, "Straße ÉTÉ ünder \x00 !?"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, component int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, **{i: 200 for i in (200, 201, 202)}}


def test_components_of_a_chain_that_no_single_task_holds(spark):
    link = F.col("id") * 7 % 300
    chain = spark.range(299).select(((F.col("id") + 1) * 7 % 300).alias("a"), link.alias("b")).repartition(4, "b")
    got = connected_components(chain, chunk=100).agg(F.count("*"), F.countDistinct("id"), F.max("component")).first()
    assert tuple(got) == (300, 300, 0)


def test_only_regions_with_several_components_are_searched_again(spark):
    # Region 1 is linked as a whole, 2 holds two components, 3 two others that the new link made or left alone.
    rows = [(1, 0, 1), (2, 0, 1), (2, 1, 2), (5, 1, 2), (7, 2, 3), (9, 2, 3)]
    regions = spark.createDataFrame(rows, "id long, tree int, region long")
    groups = spark.createDataFrame([(1, 1), (2, 1), (7, 7), (8, 7)], "id long, component long")
    new = spark.createDataFrame([(7, 8)], "a long, b long")
    found = {(r.id, r.tree, r.changed) for r in near_duplicates._undecided(regions, groups, new).collect()}
    assert found == {(2, 1, False), (5, 1, False), (7, 2, True), (9, 2, True)}
    assert all(r.changed for r in near_duplicates._undecided(regions, groups).collect())


def test_near_duplicates_match_full_set_overlap(docs, no_docs):
    got = by_id(near_duplicates.near_duplicate_groups(docs, 80))
    assert [got[i].component_id for i in range(len(TEXTS))] == [0, 1, 2, 3, 3, 5, 5, 5, 5, 9]
    assert [got[i].n_shingles for i in range(4)] == [0, 0, 0, 1]
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_copies_edited_in_different_places_join_their_original(spark):
    # Made up: copies that each match their original by 85 percent or more and hardly ever each other.
    rng = np.random.default_rng(3)
    original = [f"term{i}" for i in range(400)]
    texts = []
    for i in range(1500):
        copy = list(original)
        for place in rng.choice(80, 6, replace=False) * 5:
            copy[place] = f"edit{i}x{place}"
        texts.append(" ".join(copy))
    texts.insert(700, " ".join(original))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(df, 85).collect()} == {0}


def test_only_documents_that_may_match_a_hub_are_paired_with_it(spark):
    # Made up: copies of document 0 with 3 edits, 20 documents with 6 that match it by 86 percent, 60 with 14 that don't.
    rng = np.random.default_rng(5)
    edits = [0] + [3] * 200 + [6] * 20 + [14] * 60
    texts = []
    for i, n in enumerate(edits):
        words = [f"term{k}" for k in range(400)]
        for place in rng.choice(np.arange(1, 79), n, replace=False) * 5:
            words[place] = f"edit{i}x{place}"
        texts.append(" ".join(words))
    signed = near_duplicates.shingle_signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    members = signed.select(F.col("doc_id").alias("id"), "signature").localCheckpoint()
    hubs = members.where("id <= 200").select("id", F.lit(0).cast("long").alias("hub"))
    known = members.join(near_duplicates._with_hub_bins(hubs, members), "id", "left").withColumn("hub", F.coalesce("hub", "id"))
    known = known.withColumn("component", F.col("hub"))
    pairs = near_duplicates.forest_candidates(known, 32, 90, 66, 85).where("a = 0").collect()
    assert {r.b for r in pairs} == {i for i, n in enumerate(edits) if n == 6}


def test_signatures_tell_similar_sets_from_linked_ones():
    # Made up: pairs of sets that share 86 percent of their union, which must stay, and pairs that share 75.
    rng = np.random.default_rng(4)
    for size, similar_kept in ((4, 1), (150, 0.05), (5000, 0.5)):
        may_link = {}
        for percent in (86, 75):
            values = [np.unique(rng.integers(0, 1 << 64, size, np.uint64)) for _ in range(300)]
            apart = size * (100 - percent) // 200
            left, right = [], []
            for v in values:
                mixed = rng.permutation(v)
                left.append(np.sort(mixed[apart:]))
                right.append(np.sort(np.delete(mixed, np.arange(apart, 2 * apart))))
            may_link[percent] = near_duplicates._may_link(near_duplicates._signatures(left), near_duplicates._signatures(right), 85)
        assert may_link[86].all()
        assert may_link[75].mean() <= similar_kept


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((6, 16))
    vectors = [(centre[i % 6] + 0.12 * rng.standard_normal(16)).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, float("inf")], vectors[0][:3]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0], None)]
    got = by_id(embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    degree = dict.fromkeys(got, 0)
    for a, b in combinations(range(90), 2):
        if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93:
            degree[a] += 1
            degree[b] += 1
    assert {i: r.n_links for i, r in got.items()} == degree and max(degree.values()) > 5
    assert all(got[i].kept and got[i].component_id == i for i in got if i >= 100)


def test_repeated_lines_keep_the_earliest(spark, no_docs):
    line = "the quick brown fox jumps over it"
    texts = [f"{line}\n\nown words", f"  {line}\n{line.replace('fox', 'cat')}\nnew", line.replace("quick ", ""), "own\nown", None, "", "own word"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(lines.without_repeated_lines(df))
    assert [got[i].text for i in range(7)] == [texts[0], "new", "", "own", None, "", "own word"]
    assert [got[i].lines_removed for i in range(7)] == [0, 2, 1, 1, 0, 0, 0]
    assert lines.without_repeated_lines(no_docs).count() == 0


def test_license_phrases_match_a_word_scan(spark, docs, no_docs):
    notice = licenses.NOTICES[0][1].replace("free of charge", "free, of any charge")
    texts = ["MIT license; the Mit-License. GNU General Public License", notice, "cc bypass mit", None]
    got = by_id(licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (9, 3, 0, 5, "gpl,mit")
    assert (got[1].n_base, got[1].first_word, got[1].base_labels, got[1].labels) == (0, None, "", "mit")
    assert (got[2].labels, got[2].score, got[3].n_words) == ("", 0.0, 0)
    assert licenses.license_scan(docs).count() == len(TEXTS) and licenses.license_scan(no_docs).count() == 0


def test_packing_gives_back_every_id(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 64
    assert packing.pack_documents(no_docs, path).count() == 0


def test_cuts_are_as_cheap_as_any():
    rng = np.random.default_rng(2)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 6, 9))
        costs = rng.integers(0, 4, 9)
        at, capacity = [0, *places.tolist()], 10

        def price(cuts):
            ends = [0, *cuts]
            return sum(capacity - (b - a) + int(costs[at.index(b) - 1]) for a, b in zip(ends, ends[1:])) + ends[-1]

        ways = [c for n in range(10) for c in combinations(places.tolist(), n) if all(b - a <= capacity for a, b in zip([0, *c], [*c, at[-1]]))]
        assert price(packing.best_cuts(places, costs, capacity)) == min(map(price, ways))


def test_benchmark_passages_within_the_edits_allowed(spark, docs, no_docs):
    words = BASE.split()
    texts = ["lead in " + BASE, " ".join(words[:20] + ["new"] + words[22:]), " ".join(words[::2]), None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, BASE.upper()), (8, None), (9, ""), (10, "to be")], "item_id long, text string")
    got = by_id(benchmark_leaks.benchmark_passages(df, bench))
    assert {i: (r.item_id, r.first_word, r.edits) for i, r in got.items()} == {0: (7, 2, 0), 1: (7, 0, 2)}
    assert benchmark_leaks.benchmark_passages(no_docs, bench).count() == 0
    assert benchmark_leaks.benchmark_passages(docs, bench.where("false")).count() == 0


def test_benchmark_passages_with_all_edits_in_one_place(spark):
    # Made-up passages of several lengths, each quoted with a fifth of its words left out or changed in one place.
    items, texts, edits = [], [], []
    for n in (10, 59, 100, 400):
        item, most = [f"p{n}x{i}" for i in range(n)], n // 5
        items.append((n, " ".join(item)))
        for at in (0, (n - most) // 2, n - most):
            for put in ([], [f"new{i}" for i in range(most)]):
                texts.append(" ".join(["before"] * 30 + item[:at] + put + item[at + most :] + ["after"] * 30))
                edits.append((n, most))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(benchmark_leaks.benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (r.item_id, r.edits) for i, r in got.items()} == dict(enumerate(edits))


def _fewest_edits(item: list[str], text: list[str]) -> int:
    """Fewest edits that turn ``item`` into any part of ``text``, by the whole table of distances."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_benchmark_passages_match_all_edit_distances(spark):
    # Made-up passages over few words, quoted with words changed, left out and put in at random, some too often.
    rng = np.random.default_rng(11)

    def drawn(n):
        return [f"v{k}" for k in rng.zipf(1.3, n) % 3000]

    items = [drawn(int(n)) for n in rng.integers(5, 60, 60)]
    texts = []
    for i in range(240):
        quoted = list(items[i % 60])
        for place in sorted(rng.choice(len(quoted), int(len(quoted) * rng.choice([0.1, 0.2, 0.3])), replace=False), reverse=True):
            quoted[place : place + int(rng.integers(2))] = drawn(int(rng.integers(2)))
        texts.append(drawn(int(rng.integers(40))) + quoted + drawn(int(rng.integers(40))))
    want = {(i, k): e for i, t in enumerate(texts) for k, x in enumerate(items) if (e := _fewest_edits(x, t)) <= len(x) // 5}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{key} long, text string") for rows, key in ((texts, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks.benchmark_passages(*tables).collect()}
    # Random walks may miss a pair now and then, but never report a wrong one.
    assert got.items() <= want.items() and len(got) >= 0.98 * len(want) and len(want) > 120


def test_shortest_benchmark_passages_with_any_word_changed(spark):
    item = "who wrote the first novel".split()
    texts = [" ".join(["so", *item[:i], "other", *item[i + 1 :], "then"]) for i in range(5)] + ["so who wrote other other novel then"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(benchmark_leaks.benchmark_passages(df, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")))
    assert {i: r.edits for i, r in got.items()} == dict.fromkeys(range(5), 1)


def test_archives_round_trip_across_splits(spark, tmp_path):
    payloads = [None, b"", b"small", b"small", b"a" * 300, b"a" * 300, os.urandom(5000) + b"\x1f\x8b\x08" * 50, "é\r\n\r\n".encode() * 40]
    df = spark.createDataFrame([(i, f"http://x/ {i}", p) for i, p in enumerate(payloads)], "id long, url string, payload binary").repartition(2)
    warc.write_archives(df, f"file://{tmp_path}", "2024-01-01T00:00:00Z")
    got = {int(re.search(r"\d+", r.record_id)[0]): r for r in warc.read_archives(spark, f"file://{tmp_path}", split_bytes=257).collect()}
    assert [got[i].type for i in range(8)] == ["response"] * 5 + ["revisit"] + ["response"] * 2
    assert got[5].refers_to == "<urn:record:4>" and got[5].http_length == 300
    assert all(bytes(got[i].payload) == (p or b"") for i, p in enumerate(payloads) if i != 5)


def test_ranges_of_archives_are_read_by_tasks_of_their_own(spark, tmp_path):
    payloads = [(i, f"http://x/{i}", os.urandom(900)) for i in range(40)]
    warc.write_archives(spark.createDataFrame(payloads, "id long, url string, payload binary").coalesce(1), f"file://{tmp_path}", "2024-01-01T00:00:00Z")
    read = warc.read_archives(spark, f"file://{tmp_path}", split_bytes=2000)
    assert read.count() == 40 and read.select(F.spark_partition_id()).distinct().count() > 10


def test_shards_hold_every_row_once(docs, no_docs):
    got = shards.shuffled_shards(docs, "doc_id", "text", 3).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS))) and {r.doc_id: r.text for r in got} == dict(enumerate(TEXTS))
    slots = [sorted(r.slot for r in got if r.shard == k) for k in range(3)]
    assert slots == [list(range(4)), list(range(3)), list(range(3))]
    assert shards.shuffled_shards(no_docs, "doc_id", "text", 3).count() == 0
    assert {zlib.crc32(r.text.encode()) for r in got if r.text} == {zlib.crc32(t.encode()) for t in TEXTS if t}


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up texts: plain sentences, and ones with an invented insult or only marks.
    rng = np.random.default_rng(9)
    rows = []
    for i in range(300):
        words = [f"w{rng.integers(400)}x" for _ in range(30)]
        if i % 3 == 0:
            words[int(rng.integers(30))] = "grumblefoot"
        rows.append((i, " ".join(w + "###" if i % 5 == 0 else w for w in words), int(i % 3 == 0), int(i % 5 != 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic", "quality")


def test_toxicity_reads_disguised_words(spark, labelled, docs):
    texts, labels = labelled
    model = toxicity.fit_toxicity_model(texts, training_texts(texts, labels, "toxic"))
    new = ["you grumblefoot w1x", "you grumblef00t", "so g r u m b l e f o o t", "w1x w2x w3x", None, ""]
    got = by_id(toxicity.toxicity_scores(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model))
    assert [got[i].score >= 0.5 for i in range(6)] == [True, True, True, False, False, False]
    assert toxicity.toxicity_scores(docs, model).count() == len(TEXTS)
    assert training_texts(texts, labels, "toxic", most_rows=50).count() == 50


def test_quality_is_learned_from_held_in_labels(spark, labelled, docs):
    texts, labels = labelled
    model = quality.fit_quality_model(training_texts(texts, labels, "quality", 500))
    got = by_id(quality.quality_scores(texts, model).join(labels, "doc_id"))
    assert np.mean([(r.score >= 0.5) == r.quality for r in got.values()]) > 0.98
    assert quality.quality_scores(docs, model).where(F.col("score").between(0, 1)).count() == len(TEXTS)
    nothing = quality.fit_quality_model(training_texts(texts, labels.where("false"), "quality", 500))
    assert quality.quality_scores(docs, nothing).select("score").distinct().count() == 1
