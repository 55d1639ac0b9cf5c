"""Duplicates and leaks, compared with brute force over texts made up for the tests."""

import random
from hashlib import sha256

import pytest
import xxhash

import corpus_pipeline
from ledgerflow.llm import components, decontamination, exact_dedup, jobs, line_dedup, simhash

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "Ünïcode – one"), (904, "a" * 50_000)]


def docs_of(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, digest int, fingerprint string")


def edited(rng, words):
    words = list(words)
    words[rng.randrange(len(words))] = rng.choice("xyz")
    return words


def make_texts(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(40):
        words = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 4, 30, 60]))]
        rows += [(10 * i, " ".join(words)), (10 * i + 1, " ".join(edited(rng, words))), (10 * i + 2, " ".join(words))]
    return rows + ODD


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rows = make_texts(1)
    prints = {i: slow_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs_of(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        i: (prints[i], group[i]) for i in prints}
    assert len(found) == len(rows)


def test_exact_duplicates_and_index(spark, tmp_path):
    rows = make_texts(2)
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs_of(spark, rows), index).collect()}
    same = {}
    for i, text in rows:
        same.setdefault(text or "", []).append(i)
    for text, ids in same.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == sha256(text.encode()).hexdigest()
    again = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    batch = docs_of(spark, [(5000, rows[0][1]), (5001, "never seen")])
    kept = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(batch, again).collect()}
    assert kept == {5000: (max(same[rows[0][1]]), False), 5001: (5001, True)}
    assert again.rows().count() == len(same) + 1


def test_copies_across_both_halves_of_the_ids(spark, tmp_path):
    rows = [*make_texts(6), (None, "only here"), (None, "Ünïcode – one"), (1, "again"), (1000, "again"), (999, "again")]
    docs_of(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    same = {}
    for i, text in rows:
        same.setdefault(text or "", []).append(i)
    want = {}
    for text, ids in same.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {(i, sha256(text.encode()).hexdigest()): (keep, len(ids), i == keep) for i in ids}
    found = jobs.exact_copies(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in found} == want
    assert len(found) == len(rows)


@pytest.mark.parametrize("bits", [1, 2, 4, 7])
def test_close_fingerprints_equal_all_pairs(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(20)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 8))) for p in prints for _ in range(5)}
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {(r.a, r.b) for r in simhash.close_fingerprints(rows, bits).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= bits}


def test_close_fingerprints_are_joined_without_broadcast(spark, capsys):
    rows = spark.createDataFrame([(i,) for i in range(100)], "fingerprint long")
    simhash.close_fingerprints(rows, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_near_copies_are_joined_without_broadcast(spark, capsys):
    docs = docs_of(spark, [(i, f"text number {i % 7} made up") for i in range(50)])
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    for rows in (corpus_pipeline.drop_near_copies(spark, docs, ""), components._nearest_root(links)):
        rows.collect()  # small tables are turned into broadcasts only while the job runs
        rows.explain()
        plan = capsys.readouterr().out
        assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(" ".join(rng.choice("abcdef") for _ in range(rng.choice([3, 5, 6, 7])))
                          for _ in range(4))) for i in range(60)] + ODD + [(905, "a  b c\n\n a b c")]
    want, seen = {}, []
    for i, text in rows:
        for number, line in enumerate((text or "").split("\n")):
            if words := line.split():
                want[i, number] = not any(
                    words == o or min(len(words), len(o)) >= 5 and distance(words, o) <= 1 for o in seen)
                seen.append(words)
    found = line_dedup.repeated_lines(docs_of(spark, rows)).collect()
    assert {(r.doc_id, r.line): r.kept for r in found} == want


def test_lines_that_share_a_bit_with_others_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLOTS", line_dedup.PART)
    monkeypatch.setattr(line_dedup, "SPREAD", line_dedup.PART)  # a bit of a document stands for all its lines
    test_repeated_lines_equal_brute_force(spark)


def test_ids_beside_rows_without_an_id(spark):
    large = (1 << 53) + 1
    docs = docs_of(spark, [(None, "one line here"), (large, "another line")]).coalesce(1)
    for found in (simhash.near_duplicates(docs), line_dedup.repeated_lines(docs)):
        assert {r.doc_id for r in found.collect()} == {None, large}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_one_edit_apart_is_word_distance():
    rng = random.Random(4)
    for _ in range(3000):
        a, b = ([rng.choice("ab") for _ in range(rng.randint(1, 6))] for _ in range(2))
        assert line_dedup.one_edit_apart(" ".join(a), " ".join(b)) == (distance(a, b) <= 1)


def weighted(a, b):
    shingles = [[tuple(w[i:i + 5]) for i in range(len(w) - 4)] for w in (a, b)]
    both = sum(min(shingles[0].count(s), shingles[1].count(s)) for s in set(shingles[0]))
    return both / max(1, len(shingles[0]) + len(shingles[1]) - both)


def test_leaks_equal_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [[rng.choice(vocabulary) for _ in range(n)] for n in [5, 6, 7, 12, 20, 40, 60, 60]] + [["short"]]
    docs = []
    for i in range(60):
        filler = [rng.choice(vocabulary) for _ in range(rng.randint(0, 80))]
        passage = list(rng.choice(items))
        if i % 3 == 0:
            passage[rng.choice([0, 1, -1])] = "changed"
        at = rng.randint(0, len(filler))
        docs.append((i, filler[:at] + passage + filler[at:]))
    want = {(i, k): max(weighted(words[s:s + len(item)], item) for s in range(len(words)))
            for i, words in docs for k, item in enumerate(items) if len(item) >= 5}
    texts = [(i, ",  ".join(w).upper()) for i, w in docs] + ODD
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(99, None), (98, "")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity
             for r in decontamination.find_leaks(docs_of(spark, texts), bench).collect()}
    assert found == pytest.approx({k: v for k, v in want.items() if v >= 0.8})


@pytest.mark.parametrize("size", [38, 59, 300])
def test_leaks_with_several_words_changed_at_one_end(spark, size):
    rng = random.Random(size)
    items = [[f"w{rng.randrange(10_000)}" for _ in range(size)] for _ in range(60)]
    changed = (size - 4) // 9  # one more word, and the similarity is below 0.8
    docs = []
    for i, item in enumerate(items):
        other = [f"x{rng.randrange(10_000)}" for _ in range(changed)]
        docs.append((i, "before " + " ".join(other + item[changed:] if i % 2 else item[:-changed] + other) + " after" * size))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(60)}
    assert all(0.8 <= r.similarity < 0.84 for r in found)


def test_leaks_in_reordered_passages_and_without_ids(spark):
    rng = random.Random(9)
    items = [[f"w{rng.randrange(10_000)}" for _ in range(n)] for n in (90, 200, 200, 3000)]
    docs = [((1 << 53) + 1 + i, ["before"] * 7 + item[len(item) // 2:] + item[:len(item) // 2] + ["after"] * 300)
            for i, item in enumerate(items)]
    docs += [(None, items[0]), (None, ["nothing", "to", "be", "found", "in", "here"]), (None, items[1])]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, [(i, " ".join(w)) for i, w in docs]), bench).collect()
    assert sorted(((r.doc_id or 0), r.item_id) for r in found) == [
        (0, 0), (0, 1), *(((1 << 53) + 1 + i, i) for i in range(4))]
    assert all(r.start == (7 if r.doc_id else 0) for r in found)


def test_fingerprint_blocks_reach_every_pair_within_the_radius(spark):
    from pyspark.sql import functions as F
    rng = random.Random(10)
    hashes = [[rng.getrandbits(64) - (1 << 63) for _ in range(n)] for n in (1, 2, 3, 50, 301)]
    rows = spark.createDataFrame([(i, h) for i, hs in enumerate(hashes) for h in hs], "i int, h long")
    for r in rows.groupBy("i").agg(decontamination.fingerprint(F.col("h")).alias("p")).collect():
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes[r.i]) > len(hashes[r.i]))
        assert r.p % (1 << 64) == want
    for _ in range(2000):
        change = sum(1 << b for b in rng.sample(range(64), decontamination.RADIUS))
        assert any(change >> 8 * i & 255 in decontamination.FLIPS for i in range(8))


def test_empty_tables(spark):
    none = docs_of(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.line_report(none).count() == 0
    assert decontamination.find_leaks(none, bench).count() == 0
    assert decontamination.find_leaks(docs_of(spark, ODD), bench).count() == 0
