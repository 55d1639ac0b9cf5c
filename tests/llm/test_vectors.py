"""Vector links and codes, compared with brute force over vectors made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest

from ledgerflow.llm import jobs, vector_codes, vector_links

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, node int, code string"


def table(spark, rows):
    """Vectors with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], SCHEMA)


def cluster_rows(seed, width, groups=12, size=25):
    """Groups of vectors around the limit of 0.93, equal copies and single vectors."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=width)
        for spread in rng.uniform(0, 0.45, size=size):
            x = centre + spread * np.linalg.norm(centre) / np.sqrt(width) * rng.normal(size=width)
            rows.append(((x * 10 ** rng.uniform(-3, 3)).astype(np.float32).tolist(), g % 3))
        rows.append((centre.tolist(), g % 3))
        rows += [(centre.tolist(), label) for label in (0, 0, 1)]
    order = rng.permutation(len(rows))
    return [(int(k) * 7 + (1 << 53), *rows[i]) for k, i in enumerate(order)]


ODD = [(1, None, 0), (2, [0.0] * 20, 0), (3, [1.0, None] * 10, 0), (4, [NAN] * 20, 0), (5, [1.0, INF] * 10, 0),
       (6, [1.0] * 20, None), (7, [1.0] * 20, None), (8, [], 0), (None, [1.0] * 20, 0)]


def true_links(rows, cosine=0.93):
    ids = [r[0] for r in rows]
    x = np.array([np.array(r[1], dtype=np.float32) for r in rows], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= cosine) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    return ids, near


@pytest.mark.parametrize("width", [20, 64])
def test_linked_vectors_equal_all_pairs(spark, width):
    rows = cluster_rows(width, width)
    ids, near = true_links(rows)
    found = {r.vec_id: r for r in vector_links.linked_vectors(table(spark, rows + ODD)).collect()}
    assert len(found) == len(rows) + len(ODD)
    links = near.sum(axis=1)
    counted = np.array([found[i].n_links for i in ids])
    assert (counted <= links).all() and counted.sum() >= 0.99 * links.sum()
    root = vector_links.least_reachable(near)
    order = np.array(ids)
    least = {r: order[root == r].min() for r in np.unique(root)}
    same = [found[i].component_id == least[r] for i, r in zip(ids, root, strict=True)]
    assert np.mean(same) >= 0.99
    for i, *_ in ODD:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_crowded_bucket_is_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", 16)
    rows = cluster_rows(5, 16, groups=1, size=300)
    ids, near = true_links(rows)
    found = {r.vec_id: r.n_links for r in vector_links.linked_vectors(table(spark, rows)).collect()}
    assert sum(found.values()) >= 0.99 * near.sum()
    assert all(found[i] <= n for i, n in zip(ids, near.sum(axis=1), strict=True))


def test_empty_and_unusable_vectors(spark):
    assert vector_links.linked_vectors(table(spark, [])).count() == 0
    assert vector_links.linked_vectors(table(spark, ODD)).count() == len(ODD)
    for rows in ([], [ODD[0], *ODD[2:5]]):
        coded, books = vector_codes.compress_vectors(table(spark, rows))
        assert coded.count() == 0 and vector_codes.book_text(books) == ""


def slow_codes(rows, entries, rounds, parts=8):
    """Every part compared with every entry, in Python's whole numbers."""
    width = -(-max(len(r[1]) for r in rows) // parts)
    whole = [[int(np.floor(np.float64(np.float32(x)) * 4096)) for x in v] + [0] * (width * parts - len(v))
             for _, v, _ in rows]
    split = [[v[p * width:(p + 1) * width] for v in whole] for p in range(parts)]
    first = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0]))[:entries]
    books = [[s[k] for k in first] for s in split]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(v, e, strict=True)), i) for i, e in enumerate(book))
                 for v in s] for s, book in zip(split, books, strict=True)]

    for _ in range(rounds):
        for s, book, found in zip(split, books, assign(), strict=True):
            for i in range(len(book)):
                if members := [v for v, (_, k) in zip(s, found, strict=True) if k == i]:
                    book[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = assign()
    return ([("".join(f"{f[k][1]:02x}" for f in found), sum(f[k][0] for f in found)) for k in range(len(rows))],
            ",".join(str(x) for book in books for e in book for x in e))


@pytest.mark.parametrize(("width", "scale"), [(16, 1.0), (11, 0.001), (16, 1e6)])
def test_codes_equal_plain_search(spark, width, scale):
    rng = np.random.default_rng(width)
    rows = [(int(i), (scale * v).astype(np.float32).tolist(), int(i) % 3)
            for i, v in zip(rng.permutation(150), rng.normal(size=(150, width)), strict=True)]
    rows += [(200, rows[0][1], None), (201, rows[0][1], None), (None, rows[1][1], 1)]
    want, text = slow_codes(rows, entries=16, rounds=3)
    coded, books = vector_codes.compress_vectors(table(spark, rows + ODD[2:5]), rounds=3)
    assert vector_codes.book_text(books) == text
    largest = (1 << 63) - 1
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {
        r[0]: (c, min(e, largest)) for r, (c, e) in zip(rows, want, strict=True)}


def test_bounds_spare_distances():
    rng = np.random.default_rng(3)
    entries = vector_codes.whole(rng.normal(size=(16, 8)))
    parts = vector_codes.whole(np.repeat(rng.normal(size=(16, 8)), 50, axis=0) + 0.1 * rng.normal(size=(800, 8)))
    pivots = vector_codes.choose_pivots(entries, vector_codes.PIVOTS)
    *_, tried = vector_codes.nearest(parts, entries, vector_codes.distances(parts, pivots), pivots)
    assert tried < 0.7 * len(parts) * len(entries)


def test_compressed_vectors_job(spark, odd):
    rows = [(r.vec_id, r.embedding, r.label) for r in jobs.embeddings(spark, odd).collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    want, text = slow_codes(rows, entries=16, rounds=6)
    by_label = {}
    for (_, _, label), (_, error) in zip(rows, want, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256)
             for r in jobs.compressed_vectors(spark, odd).collect()}
    assert found == {i: (c, e, by_label[label], sha256(text.encode()).hexdigest())
                     for (i, _, label), (c, e) in zip(rows, want, strict=True)}
