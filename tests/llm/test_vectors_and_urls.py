"""Vector operators against brute force, and URL verdicts against literal ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from featurelake.llm import url_filter, vector_duplicates, vector_search
from featurelake.llm.graphs import roots
from featurelake.operators.components import connected_components

VECTORS = "vec_id long, label int, embedding array<float>, cell int"


def made_vectors():
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 8))
    good = (centres[random.integers(0, 12, 300)] + 0.3 * random.normal(size=(300, 8))).astype(np.float32)
    good[7] = good[3]
    rows = [(i, int(i % 2), v.tolist(), 1) for i, v in enumerate(good)]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    return good.astype(float), rows + [(1000 + i, 0, v, 1) for i, v in enumerate(odd)] + [(2000, None, good[0].tolist(), 1)]


def test_linked_vectors_equal_brute_force(spark):
    good, rows = made_vectors()
    rows += rows[:5] + rows[3:4]  # repeated rows change nothing
    links = vector_duplicates.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    got = {r.vec_id: (r.n_links, r.component_id) for r in links}
    assert len(links) == len(got)
    unit, label = good / np.linalg.norm(good, axis=1)[:, None], np.arange(len(good)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    first = roots(linked)
    assert got == {i: (linked[i].sum(), first[i]) for i in range(len(good)) if linked[i].any()}


def test_tiles_compare_each_pair_once_and_no_two_guests():
    random = np.random.default_rng(3)
    home, part = random.random(900) < 0.6, random.integers(0, 2, 900)
    for whole in (True, False):
        met = np.zeros((900, 900), int)
        for rows, columns in vector_duplicates.blocks_to_compare(home, part, whole):
            met[np.ix_(rows, columns)] += 1
            both = np.intersect1d(rows, columns)
            met[np.ix_(both, both)] = np.triu(np.ones((len(both), len(both)), int))
        wanted = (home[:, None] | home[None, :]) & (whole | (part[:, None] != part[None, :]))
        np.fill_diagonal(met, 0)
        np.fill_diagonal(wanted, False)
        assert (met + met.T == wanted).all()


def test_vectors_in_many_tiles_and_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE", 16)
    good, rows = made_vectors()
    rows = [(i, 0, v, c) for i, _, v, c in rows[:300]]
    rows += [(3000, 0, [2.0], 1), (3001, 0, [5.0], 1), (3002, 0, [-1.0], 1), (3003, 0, [1.0, 0.0], 1), (3004, 0, [1.0, 0.1], 1), (3005, 0, [], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    unit = good / np.linalg.norm(good, axis=1)[:, None]
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    first = roots(linked)
    expected = {i: (linked[i].sum(), first[i]) for i in range(len(good)) if linked[i].any()}
    assert got == expected | {3000: (1, 3000), 3001: (1, 3000), 3003: (1, 3003), 3004: (1, 3003)}


def test_search_equals_brute_force(spark):
    good, rows = made_vectors()
    short = [(3000 + 50 * i, 0, [float(i), 1.0], 1) for i in range(3)]
    table = spark.createDataFrame(rows + rows[:60] + rows[:1] + short, VECTORS)
    got = sorted(map(tuple, vector_search.top_k(table, F.col("vec_id") % 50 == 0).collect()))
    ids = np.array([*range(len(good)), 1001, 2000])
    whole = np.floor(256 * np.vstack([good, np.zeros((1, 8)), good[:1]]))
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(ids[q], rank + 1, ids[i], int(scores[i])) for rank, i in enumerate(best)]
    # The three short vectors, whose products are 65536 (j k + 1), find only each other.
    expected += [(3000 + 50 * i, n + 1, 3000 + 50 * j, 65536 * (i * j + 1)) for i, best in enumerate([(1, 2), (2, 0), (1, 0)]) for n, j in enumerate(best)]
    assert got == sorted(expected)
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_empty_vector_and_page_tables(spark):
    assert vector_duplicates.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_url_rules_and_learnt_templates(spark):
    urls = {
        "https://a.Example.COM/de/x": ("a.example.com", "/de/x", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://x.net/": ("x.net", "/", "net/", "block"),
        "http://example.net/en/1?x#y": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(table).collect()}
    assert got == dict(enumerate(urls.values()))
    # Numbered pages of one template: the rule names those that start with 1, the template tells the others.
    pages = spark.createDataFrame([(i, f"http://h.org/item/{i}") for i in range(100, 210)], "page_id long, url string")
    verdicts = url_filter.judge_urls(pages, [("h.org/item/1", "block")]).collect()
    assert {r.verdict for r in verdicts} == {"block"} and sum(r.rule is None for r in verdicts) == 10


def test_url_sections_without_examples_follow_many_others(spark):
    # Ten of one host's sections are blocked by rules, and one of the other's.
    rules = [(f"many.org/{c}/", "block") for c in "abcdefghij"] + [("one.org/a/", "block")]
    urls = [f"http://{host}.org/{c}/page" for host in ("many", "one") for c in "abcdefghijk" for _ in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.host, r.path[1]): r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert verdicts["many.org", "k"] == "block"
    assert {verdicts["one.org", c] for c in "bcdefghijk"} == {"allow"}
