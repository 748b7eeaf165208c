import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
import xxhash

from eventide.llm.simhash import drop_near_duplicates, fingerprint_texts, near_duplicate_texts


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one two three"), (6, "É ß Straße a b"), (6, "É ß Straße a b")]
    for group in range(25):
        text = rng.choices(words, k=400)
        for copy in range(rng.randint(1, 6)):
            own = list(text)
            for _ in range(copy * 2):
                own[rng.randrange(400)] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(own)))
    return rows + [(50, rows[-1][1]), (None, "no id here at all"), (None, rows[-1][1])]


def test_fingerprints_equal_the_plain_definition():
    texts = [t for _, t in near_texts()]
    assert fingerprint_texts(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]


def test_components_equal_comparing_all_pairs(spark, documents):
    rows = near_texts()
    prints = np.array([plain_fingerprint(t) for _, t in rows], "u8")
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    reach = near
    while (wider := (reach.astype(int) @ near.astype(int)) > 0).sum() > reach.sum():
        reach = wider
    ids = np.array([i if i is not None else 1 << 40 for i, _ in rows])
    want = sorted((int(i), int(ids[r].min())) for i, r in zip(ids, reach))
    got = near_duplicate_texts(documents(rows)).collect()
    assert sorted((r.doc_id if r.doc_id is not None else 1 << 40, r.component_id if r.component_id is not None else 1 << 40) for r in got) == want
    assert len({b for _, b in want}) < len({a for a, _ in want})


def test_split_groups_give_the_same_components(spark, documents):
    from eventide.llm.links import connected_components
    from eventide.llm.simhash import link_fingerprints, with_fingerprints

    prints = with_fingerprints(documents(near_texts())).select("fingerprint").distinct()
    groups = []
    for limit in (1 << 16, 1):
        found = {}
        for r in connected_components(link_fingerprints(prints, group_rows=limit)).collect():
            found.setdefault(r.root, set()).add(r.node)
        groups.append(sorted(map(sorted, found.values())))
    assert groups[0] == groups[1] and groups[0]


def test_one_row_of_each_component_is_kept(spark, documents):
    docs = documents(near_texts()).withColumn("_id", F.lit("own")).withColumn("fingerprint", F.lit("own"))
    kept = drop_near_duplicates(docs)
    groups = {r.component_id for r in near_duplicate_texts(docs).collect()}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(g for g in groups if g is not None)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() <= 1
    plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") <= 2


def test_empty_table(spark, documents):
    assert near_duplicate_texts(documents([])).count() == 0
