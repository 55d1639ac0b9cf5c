"""Fill-in-the-middle texts, compared with plain string handling and restored exactly."""

import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from ledgerflow.llm import fill_in_middle as fim
from ledgerflow.llm import jobs

TOKEN = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """The same arrangement by slicing and joining strings."""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    h = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), output


TEXTS = ["", " ", "a", " a", "a ", "\n\n a\tb  c \x0b", "é ü x   y", "has <M> inside", "<<S", "x <", "P> <",
         "long word " * 30_000, "ü" * 200_000, "\x85 \x1c a"]


def test_arranged_like_plain_strings(spark):
    rows = [(i * 100 + k, t) for i in range(25) for k, t in enumerate(TEXTS)]
    rows += [((1 << 53) + 1, "one two three"), (None, "one two three"), (99, "twice"), (99, "twice")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in [*rows, (5000, None)]],
                                 "doc_id long, text string, output string, n int")
    found = fim.with_restored(fim.fill_in_middle(docs)).collect()
    want = [plainly(i, t) for i, t in [*rows, (5000, "")]]
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(want, key=key)
    texts = {i: t or "" for i, t in rows}
    assert all(r.restored == texts.get(r.doc_id, "") for r in found)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@given(st.text(alphabet="<>PSM a\n"), st.data(), st.sampled_from(["psm", "spm"]))
def test_rotation_restores_exactly(text, data, form):
    raw = text.encode()
    if not any(s in raw for s in fim.SENTINELS):
        first = data.draw(st.integers(0, len(raw)))
        second = data.draw(st.integers(first, len(raw)))
        assert fim.restore(fim.transform(raw, first, second, form), form) == raw


def test_digests_of_all_documents(spark, odd):
    texts = {r.doc_id: r.text or "" for r in jobs.documents(spark, odd).collect()}
    found = jobs.middle_last_texts(spark, odd).collect()
    assert len(found) == len(texts)
    for r in found:
        *head, output = plainly(r.doc_id, texts[r.doc_id])
        assert list(r)[:5] == head
        assert r.output_sha256 == sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()
