"""The manifest, shards and vector clusters of small tables against plain Python."""

import hashlib
import math
import zlib

import numpy as np
import pytest

from eventide.llm import centroids, merkle, reports, shards

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, size string, shard int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def tables(tmp_path):
    """A folder with one table of the given rows."""

    def make(name, rows):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return make


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows and columns named like results."""
    langs = ["en", None, "", "é", "en", "en", "zz"]
    rows = [(i, f"text {i % 5}" * (i % 3), langs[i % 7], "a" if i % 4 else None, i if i % 6 else None, "x", "y", 1) for i in range(60)]
    rows += [(100, None, "en", "b", 5, "x", "y", 1), (101, "ü" * 200_000, "en", "b", 200_000, None, None, None)]
    return spark.createDataFrame(rows + rows[:3], DOCUMENTS)


def climb(nodes):
    """The root above ``nodes``, and for each the digests before and after it on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            first = at[i] - at[i] % 2
            run, inside = nodes[first : first + 2], at[i] % 2
            path.append(("".join(run[:inside]), "".join(run[inside + 1 :])))
            at[i] //= 2
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected_manifest(rows):
    def leaf(r, more=0):
        n_chars = None if r.n_chars is None else r.n_chars + more
        values = (r.doc_id, r.source, r.lang, n_chars, r.text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r.lang == lang), key=lambda r: (r.doc_id, leaf(r))) for lang in langs]
    trees = [climb([leaf(r) for r in group]) for group in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for r, path in zip(group, paths):
            path = path + top
            folded = leaf(r, more=zlib.crc32(str(r.doc_id).encode()) % 7 == 0)
            for before, after in path:
                folded = sha(before + folded + after)
            yield r.doc_id, leaf(r), subroot, root, sha("".join(b + a for b, a in path)), folded, folded == root


@pytest.mark.parametrize("height", [1, 2, merkle.HEIGHT])
def test_manifest_equals_a_plain_tree(spark, odd_documents, tables, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "BLOCK", merkle.RUN**height)
    found = reports.document_manifest(spark, tables("documents", odd_documents))
    got = sorted(map(tuple, found.collect()))
    assert got == sorted(expected_manifest(odd_documents.collect()))
    assert {verified for *_, verified in got} == {True, False}


def test_manifest_of_no_rows_and_of_one(spark, odd_documents, tmp_path):
    for n in (0, 1):
        odd_documents.limit(n).write.parquet(f"{tmp_path}/{n}/documents.parquet")
        found = reports.document_manifest(spark, f"{tmp_path}/{n}").collect()
        assert len(found) == n
        assert all(r.leaf == r.subroot == r.root and r.proof_sha256 == sha("") for r in found)


def test_shards_hold_every_row_in_near_equal_bytes(spark, odd_documents, tables):
    found = reports.document_shards(spark, tables("documents", odd_documents)).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_documents.collect()}
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in odd_documents.collect())
    assert all(r.size == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
    assert set(by_shard) <= set(range(40)) and {r.law for r in found} == {"bytes"}
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())


def test_no_documents_fill_no_shard(spark, odd_documents, tables):
    assert reports.document_shards(spark, tables("documents", odd_documents.limit(0))).collect() == []


def test_slots_are_balanced_and_few_move_when_a_shard_is_added():
    rng = np.random.default_rng(1)
    sizes = {int(s): int(n) for s, n in enumerate(rng.pareto(2, 8000) * 1000)}
    first = shards.balance(sizes, 40)

    def held(slot_map):
        return np.bincount([slot_map[s] for s in sizes], weights=list(sizes.values()))

    assert held(first).max() - held(first).min() < 0.001 * held(first).mean()
    assert shards.balance(sizes, 40, current=first) == first
    grown = shards.balance(sizes, 41, current=first)
    assert abs(held(grown) / held(grown).mean() - 1).max() <= shards.TOLERANCE
    moved = sum(sizes[s] for s in sizes if grown[s] != first[s])
    assert moved < 1.5 * sum(sizes.values()) / 41


def test_slot_maps_are_versioned(spark, odd_documents, tmp_path):
    folder = f"{tmp_path}/map"
    first = shards.shard_records(odd_documents, folder, shards=3)
    again = shards.shard_records(odd_documents, folder, shards=3)
    assert sorted(first.collect()) == sorted(again.collect())
    grown = shards.shard_records(odd_documents, folder, shards=5)
    assert {r.map_version for r in grown.collect()} == {1} == {shards.latest_version(spark, folder)}
    old = shards.load_map(spark, folder, 0)
    assert all(old[r.virtual_slot] == r.shard for r in first.collect())


def plain_clusters(rows, count=40, rounds=5):
    kept = [r for r in rows if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    x = np.array([[math.floor(256 * v) for v in r.embedding] for r in kept], "i8")
    start = sorted((i for i, r in enumerate(kept) if r.vec_id is not None), key=lambda i: sha(f"2:{kept[i].vec_id}"))
    centres = x[start[:count]].copy()
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centres) ** 2).sum(axis=2)
        cluster, distance = apart.argmin(axis=1), apart.min(axis=1)
        for c in set(cluster) if turn < rounds else ():
            centres[c] = [int(total) // int((cluster == c).sum()) for total in x[cluster == c].sum(axis=0)]
    for r, c, d in zip(kept, cluster, distance):
        text = ",".join(map(str, centres[c]))
        yield r.vec_id, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), sha(text)


def test_clusters_equal_plain_rounds(spark, tables):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(c % 9, 0.3, 64).round(2).tolist() for c in range(150)]
    vectors += [[0.5] * 64] * 5 + [[0.0] * 63 + [float("nan")], [0.0] * 63 + [float("-inf")], [1.0] * 63, [1.0] * 63 + [None], [], None]
    rows = [(i, v, "x", 1.0) for i, v in enumerate(vectors)] + [(None, vectors[0], "x", 2.0), (1, vectors[1], "y", 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, cluster double")
    found = reports.vector_clusters(spark, tables("embeddings", table))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_clusters(table.collect())))


def test_no_usable_vectors_give_no_clusters(spark, tables):
    table = spark.createDataFrame([(1, [1.0]), (2, None)], "vec_id long, embedding array<float>")
    assert reports.vector_clusters(spark, tables("embeddings", table)).collect() == []


def test_nearest_breaks_ties_by_the_smaller_number():
    x = np.array([[0, 0], [5, 5], [1000, -1000]])
    centres = np.array([[3, -3], [-3, 3], [3, -3], [10, 10]])
    number, distance = centroids.nearest(x, centres)
    want = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert number.tolist() == want.argmin(axis=1).tolist() and distance.tolist() == want.min(axis=1).tolist()
