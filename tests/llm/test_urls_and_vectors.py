import random

import numpy as np

from eventide.llm.near_vectors import near_duplicate_vectors
from eventide.llm.url_rules import build_cascade, judge_urls


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"k{i}" for i in range(3000)]
    listed = set(random.Random(1).sample(keys, 300))
    frame = lambda x: spark.createDataFrame([(k,) for k in x] + [(None,)], "key string")
    cascade = build_cascade(frame(listed), frame(keys))
    assert len(cascade) > 1 and {k for k in keys if k.encode() in cascade} == listed
    assert not build_cascade(frame([]), frame(keys))


def test_longest_rule_decides(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/y", "allow"), ("org", "/", "block")]
    urls = {
        "http://A.com/x/1?q=/": ("a.com/x/", "block"),
        "https://b.A.com/x/yes#f": ("b.a.com/x/y", "allow"),
        "http://c.b.a.com/x/no": ("a.com/x/", "block"),
        "http://xa.com/x/": ("com/", "allow"),
        "http://org": (None, "allow"),
        "http://org/": ("org/", "block"),
        "no scheme/org/": (None, "allow"),
        None: (None, "allow"),
        "http://": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 16))
    near = base[:300] + rng.normal(size=(300, 16)) * 0.25
    x = np.concatenate([base, near, base[:1].repeat(40, 0), base[5:6] + rng.normal(size=(200, 16)) * 0.05]).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, []), (9006, [1.0] * 17), (9007, [1.0] * 3)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert found[1800].component_id == 0 and not found[1800].kept and got[0] >= 40
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)
    assert near_duplicate_vectors(vectors.where("false")).count() == 0
