"""Near duplicates, repeated lines, shards, leaks, neighbours, archive and quality against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fjord.llm import (decontamination, near_duplicates, neighbours, quality, repeated_lines, sharding, web_archive)
from fjord.llm.components import components
from fjord.llm.scratch import Scratch
from fjord.sources.tables import read_table

SCHEMA = "doc_id long, text string, component string"


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(1, len(words))))}


def groups(rows: list[tuple], width: int, percent: int) -> dict[int, int]:
    """Smallest id reachable by links, from all pairs."""
    sets, least = [shingles(r[1], width) for r in rows], {r[0]: r[0] for r in rows}
    links = [(rows[i][0], rows[j][0]) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.fixture(scope="module")
def similar_rows() -> list[tuple]:
    """Texts of 1 to 400 words with copies in which some words differ, and chains of such copies."""
    draw, rows = random.Random(11), []
    for size in [1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 30, 40, 60, 100, 200, 400] * 2:
        words = [f"w{draw.randrange(60)}" for _ in range(size)]
        for _ in range(6):
            rows.append((len(rows), " ".join(words), "x"))
            for _ in range(draw.randrange(1 + size // 30 + 1)):
                words[draw.randrange(size)] = f"v{draw.randrange(1000)}"
            if draw.random() < 0.3:
                words = words[:max(1, int(size * 0.95))] + words[max(1, int(size * 0.95)) + 1:]
                size = len(words)
    rows += [(len(rows), None, "x"), (len(rows) + 1, "", "x"), (len(rows) + 2, " \t", "x")]
    return rows


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, similar_rows, width, percent):
    found = near_duplicates.near_duplicates(spark.createDataFrame(similar_rows, SCHEMA), width=width, percent=percent)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {i: r["component_id"] for i, r in rows.items()} == groups(similar_rows, width, percent)
    assert all(rows[i]["n_shingles"] == len(shingles(text, width)) for i, text, _ in similar_rows)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_large_family_of_copies_around_the_threshold(spark, width, percent):
    draw, rows = random.Random(5), []
    base = [f"w{draw.randrange(500)}" for _ in range(250)]
    variants = [[*base[:40], *(f"u{k}-{i}" for i in range(12)), *base[52:]] for k in range(3)]
    for i in range(240):
        words = list(variants[i % 3] if i % 2 else base)
        for _ in range(draw.randrange(2, 14)):
            words[draw.randrange(250)] = f"v{draw.randrange(40)}"
        rows.append((i, " ".join(words), "x"))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), width=width, percent=percent)
    expected = groups(rows, width, percent)
    assert 10 < len(set(expected.values())) < 230
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_repeated_rows_and_shared_ids_are_grouped_by_text(spark):
    long = " ".join(map(str, range(50)))
    rows = [(5, long, ""), (5, long, ""), (5, "other words stand here now", ""), (None, long + " end", ""), (9, long + " x", "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(r["component_id"] == 5 for r in found)
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_preparation_drops_rows_with_repeated_and_null_ids(spark, tiny):
    item = read_table(spark, tiny, "benchmark").filter("length(text) > 100").first()["text"]
    # Made-up texts: near copies under one id and under none, and a benchmark item under a null id.
    words = [f"w{i}" for i in range(200)]
    rows = [(7, " ".join([*words, end])) for end in "abc"] + [(None, " ".join([*words, "d"])), (None, item), (8, "alone here")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    stages, scratch = dict(corpus_pipeline.STAGES), Scratch(spark)
    for name in ("repeated_lines", "near_duplicates", "benchmark"):
        docs = scratch.table(stages[name](spark, docs, tiny), name)
    assert Counter(r["doc_id"] for r in docs.collect()) == Counter([7, 8])
    assert docs.columns == ["doc_id", "text", "n_chars"]


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(60), 60)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links, Scratch(spark), "chain").collect()}
    assert found == {**{i: 0 for i in range(1, 60)}, 101: 100}


def plain_line_dedup(rows: list[tuple]) -> dict[tuple, str | None]:
    """First occurrences by id and position; later ones are cut."""
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(set(rows), key=lambda r: r[0]):
        if not (text or "").strip():
            out[doc_id, text] = text
            continue
        lines, gone = text.split("\n"), set()
        size = min(3, len(lines))
        spans = [(i, size) for i in range(len(lines) - size + 1)] + [
            (i, n) for n in (1, 2) for i in range(len(lines) - n + 1) if " ".join(lines[i:i + n]).count(" ") >= 49]
        for at, n in sorted(spans):
            if (passage := tuple(lines[at:at + n])) in seen:
                gone.update(range(at, at + n))
            seen.add(passage)
        out[doc_id, text] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_repeated_passages_keep_their_first_occurrence(spark):
    draw = random.Random(4)
    passage, long = ["p1", "p2", "p3", "p4"], "word " * 50 + "end"
    rows = [(i, "\n".join([*draw.choices("abcdefgh", k=draw.randrange(5)), *passage[:draw.randrange(5)],
                           *[long] * draw.randrange(2), *draw.choices("abcdefgh", k=3)]), "z") for i in range(60)]
    rows += [(100, None, ""), (101, "", ""), (102, "  ", ""), (103, "solo", ""), (104, "solo", ""), (104, "solo", ""),
             (105, "a\n" * 20, ""), (106, rows[0][1], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string").withColumn("at", F.col("text"))
    found = repeated_lines.remove_repeats(docs).collect()
    expected = plain_line_dedup([r[:2] for r in rows])
    assert len(found) == len(rows)
    assert all(r["text"] == expected[r["doc_id"], r["at"]] for r in found)
    assert repeated_lines.remove_repeats(docs.limit(0)).count() == 0


def test_long_passages_on_two_lines_are_removed(spark):
    passage = "\n".join([" ".join(f"a{i}" for i in range(26)), " ".join(f"b{i}" for i in range(25))])
    short = "good morning\nall of you"
    rows = [(i, f"start {i}\n{passage}\nmiddle {i}\n{short}\nend {i}") for i in range(2)]
    found = repeated_lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: rows[0][1], 1: f"start 1\nmiddle 1\n{short}\nend 1"}


def test_shards_are_even_and_narrow(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["de", "en", None]), draw.choice(["a", "b", "c", "d"]), draw.randrange(1000)) for i in range(2000)]
    rows += [(None, "en", "a", None)] * 700
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, slot int")
    table = table.withColumnRenamed("slot", "n")
    found = sharding.shard(table, ["lang", "source", "n"], 16).toPandas()
    assert len(found) == len(rows)
    counts = found.groupby("shard").size()
    assert len(counts) == 16
    assert counts.max() - counts.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])
    # Most shards can be skipped by a filter on either column.
    assert found.groupby("shard")["source"].nunique().mean() < 3
    assert sharding.shard(table.limit(0), ["lang", "n"], 4).count() == 0


def test_the_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack([x.ravel() for x in np.meshgrid(*[np.arange(1 << bits)] * dims)], 1)
        index = sharding.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_leaks_are_found_whole_and_changed(spark):
    draw = random.Random(8)

    def other(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))

    items = [(i, other(n)) for i, n in enumerate([6, 20, 40, 40, 60])]
    items += [(7, "too short"), (8, None), (9, "")]
    changed = items[4][1].split()
    changed[30] = "changed"
    rows = [(i, f"{other(30)}\n{items[i][1].upper()}\n{other(9)}") for i in range(5)]
    rows += [(10, f"{other(50)} {' '.join(changed)} {other(50)}"), (11, other(500)), (12, None), (13, ""),
             (14, " ".join(items[2][1].split()[:20])), (15, "too short"), (16, f"{items[2][1]} {items[3][1]}"), (None, items[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r["doc_id"], r["item_id"]): r for r in found}
    assert set(pairs) == {*((i, i) for i in range(5)), (10, 4), (15, 7), (16, 2), (16, 3), (None, 1)}
    assert pairs[1, 1]["first_word"] == 30
    assert pairs[1, 1]["similarity"] == 1
    assert decontamination.find_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_neighbours_are_those_of_a_full_search(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:900] = vectors[100]  # many equal ones
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    odd = [(-1, None), (-2, []), (-3, [0.0] * 64), (-4, [None] * 64), (-5, [float("nan")] * 64), (None, [1.0] * 64)]
    table = table.unionByName(spark.createDataFrame(odd, table.schema))
    rows = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    exact, right = vectors.astype(np.float64), 0
    for query, own in rows.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(exact)), -scores)) if i != query][:20]
        own = own.sort_values("rank")
        right += len(set(best) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.array_equal(own["score"], scores[own["vec_id"]])
        if 100 <= query < 900:
            assert own["vec_id"].tolist() == best
    assert rows["query_id"].nunique() == 60
    assert right / (60 * 20) >= 0.9
    few = neighbours.nearest(table.filter("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_among_vectors_of_unequal_length(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(5000, 64)) * draw.lognormal(sigma=1, size=(5000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    scores = vectors[::50] @ vectors.T
    scores[np.arange(100), np.arange(0, 5000, 50)] = -np.inf
    right = sum(len({*np.argsort(-scores[query // 50])[:20]} & {*own["vec_id"]}) for query, own in rows.groupby("query_id"))
    assert right / (100 * 20) >= 0.9


def test_archive_restores_every_payload(spark, scratch):
    big, other = "<p>é</p>" * 200, "x" * 1000
    rows = [(1, "http://a/", big), (2, "http://b/", big), (3, None, big), (4, "u", "small"), (5, "u", "small"),
            (6, "u\r\nEvil: 1", None), (7, "u", other), (None, "u", other), (8, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha256", F.lit("x"))
    web_archive.write_archive(pages, f"{scratch}/archive")
    found = web_archive.read_archive(spark, f"{scratch}/archive").select(
        "*", web_archive.page_in("WARC-Record-ID").alias("page_id"), web_archive.field("WARC-Type").alias("kind"),
        web_archive.page_in("WARC-Refers-To").alias("refers_to")).collect()
    by_page = {r["page_id"]: r for r in found}
    html = {r[0]: (r[2] or "").encode() for r in rows}
    assert {p: bytes(r["payload"]) for p, r in by_page.items()} == html
    assert {p: r["refers_to"] for p, r in by_page.items() if r["kind"] == "revisit"} == {1: 3, 2: 3, None: 7}
    for r in found:
        head, _, body = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert body[length:] == b"\r\n\r\n"
        assert hashlib.sha1(bytes(r["payload"])).hexdigest().encode() in head
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == len(set(html.values()))


def test_damaged_payloads_are_reported(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/damaged")
    spark.createDataFrame([(hashlib.sha256(b"text").hexdigest(), b"tent")], "sha256 string, payload binary").write.mode(
        "overwrite").parquet(f"{scratch}/damaged/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, f"{scratch}/damaged").collect()


def test_quality_filter_on_held_out_reviews(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scorer = quality.train(docs, labels.filter(~held_out))
    rows = scorer.score(docs).join(labels.filter(held_out).distinct(), "doc_id").collect()
    verdicts = Counter((r["quality"] == 0 or r["toxic"] == 1, r["reject_score"] > 0.5) for r in rows)
    assert verdicts[True, True] >= 0.85 * (verdicts[True, True] + verdicts[True, False])
    assert verdicts[False, True] <= 0.01 * (verdicts[False, True] + verdicts[False, False])


@pytest.mark.parametrize(("reviewed", "sample"), [(20, 1500), (200, 600)])
def test_quality_filter_keeps_sound_documents_where_reviews_are_few(spark, reviewed, sample):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1000))
    scorer = quality.train(docs, labels.filter(part < reviewed), sample=sample)
    rows = scorer.score(docs).join(labels.filter(part >= 800).distinct(), "doc_id").collect()
    verdicts = Counter((r["quality"] == 0 or r["toxic"] == 1, r["reject_score"] > 0.5) for r in rows)
    assert verdicts[True, True] >= 0.8 * (verdicts[True, True] + verdicts[True, False])
    assert verdicts[False, True] <= 0.02 * (verdicts[False, True] + verdicts[False, False])


def test_quality_filter_without_reviews_and_on_odd_rows(spark):
    rows = [(i, f"plain words number {i} stand here in a row") for i in range(200)]
    rows += [(i, "spam spam spam spam ham ham ham ham " * 5) for i in range(200, 240)]
    odd = [(None, None), (300, ""), (300, " "), (301, "x" * 100_000)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string").withColumn("votes", F.lit("x"))
    scores = quality.train(docs).score(docs).collect()
    assert all((r["reject_score"] > 0.5) == (r["doc_id"] is not None and 200 <= r["doc_id"] < 240) for r in scores)
    empty = docs.limit(0)
    assert quality.train(empty).score(empty).count() == 0


def test_quality_filter_fetches_only_telling_features(spark):
    # made-up examples: feature 0 or 1 tells the label, and each example has 50 features of its own
    rows = [([i % 2, *range(100 + 50 * i, 150 + 50 * i)], float(i % 2)) for i in range(200)]
    examples = quality.only_telling(spark.createDataFrame(rows, "features array<int>, label double")).to_pylist()
    assert examples == [{"features": [i % 2, quality.FEATURES], "label": float(i % 2)} for i in range(200)]
