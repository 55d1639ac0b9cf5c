"""Personal data and secrets against plain searches; the people and credentials are made up."""

import random
import re

from pyspark.sql import functions as F

from ledgerflow.llm import pii, secrets
from ledgerflow.llm.automata import Automaton

PII = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up card, phone and account numbers, addresses and credentials.
PARTS = ["4111 1111 1111 1111", "4111111111111112", "+1 (809) 555-2752", "+49 30 1", "10.0.0.255",
         "1.2.3.256", "1.2.3.4.5.6.7.8", "a.b@c.de", "@x.y", "x@y", "a@b.c@d.e", "..", "-", " ", "é", "\n", "7",
         "GB82 WEST 1234 5698 7654 32", "DE00 1234 5678 9012 3456 78"]


def luhn(number):
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_search(spark):
    rng = random.Random(1)
    texts = [None, "", *PARTS, "1" * 5000, *("".join(rng.choices(PARTS, k=rng.randint(1, 9))) for _ in range(500))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, email int")
    found = {r.doc_id: r.findings for r in pii.find_pii(docs).collect()}
    for i, text in enumerate(texts):
        want = [(kind, *m.span()) for kind, pattern in PII.items()
                for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
        assert [(f.kind, f.start, f.end) for f in found[i] if f.kind != "iban"] == want, text
    accounts = [f for f in found[2 + PARTS.index("GB82 WEST 1234 5698 7654 32")] if f.kind == "iban"]
    assert [(f.start, f.end) for f in accounts] == [(0, 27)]
    assert not any(f.kind == "iban" for f in found[2 + PARTS.index("DE00 1234 5678 9012 3456 78")])


def test_personal_data_in_a_text_with_very_many_matches(spark):
    text = "".join(f"u{i}@mail.example, " for i in range(40_000))  # made-up addresses
    found = pii.find_pii(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().findings
    assert [(f.start, f.end) for f in found] == [m.span() for m in re.finditer(PII["email"], text)]


def test_words_before_a_finding_raise_its_score(spark):
    # Made-up addresses, 40 and 41 characters behind the word, in every position of a block.
    texts = [(i, "é" * i + "contact" + " " * (33 + i % 2) + "a@b.example") for i in range(2 * pii.BLOCK)]
    found = pii.find_pii(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id % 2, round(r.findings[0].score, 2)) for r in found} == {(0, 1.0), (1, 0.9)}


def test_account_numbers_before_capitals_and_digits(spark):
    # Published example account numbers; the sentences are made up.
    numbers = ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO9386011117947"]
    after = [" Please", " 12 Euro", " BIC", " A", ", Bank", "\n7", " DE89370400440532013000", ""]
    texts = [(i, f"Konto {n}{a}", len(n)) for i, (n, a) in enumerate((n, a) for n in numbers for a in after)]
    found = {r.doc_id: [(f.start, f.end) for f in r.findings if f.kind == "iban"]
             for r in pii.find_pii(spark.createDataFrame(texts, "doc_id long, text string, n int")).collect()}
    for i, text, n in texts:
        assert found[i][0] == (6, 6 + n), text
        assert len(found[i]) == (2 if text.endswith(" DE89370400440532013000") else 1), text


def test_known_secrets_equal_plain_search():
    rng = random.Random(2)
    parts = ["password", "PassWD", "api_key", "apikey", "token", "ſecret", '"', " ", "=", ":", "AKIA", "'",
             "0123456789abcdef", "ABCDEFGHIJ0123456789", "deadbeef", "z", "secret", "\n"]
    assign = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                        re.IGNORECASE | re.ASCII)
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = [(*m.span(), 0) for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(a, b, secrets.KINDS.index(k)) for a, b, k, _ in secrets.known_secrets(text)] == sorted(
            want, key=lambda f: (f[0], f[2]))


def test_automaton_tells_formats_apart():
    rng = random.Random(3)
    strings = ["ab" * (1 + int(rng.expovariate(0.5))) for _ in range(500)]
    inferred = Automaton(strings)
    assert len(inferred.states) < 6
    assert inferred.log_likelihood("ab" * 12, 2) > inferred.log_likelihood("aabb" * 6, 2) + 1


def test_strings_in_the_format_of_known_secrets_are_found(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)) for _ in range(80)]
    rows = [(i, f"key AKIA{k} end", "x") for i, k in enumerate(keys)]
    rows += [(100, "ASIA" + keys[0]), (101, "see mail8.example.com/today"), (102, None), (103, "")]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = secrets.fit_secrets(docs)
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings]
             for r in secrets.find_secrets(docs, model).collect()}
    assert found[0] == [("access", 4, 24)]
    assert found[100] == [("like_access", 0, 20)]
    assert found[101] == found[102] == found[103] == []
    large = spark.createDataFrame([(None, "a"), ((1 << 53) + 1, "b")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in secrets.find_secrets(large, model).collect()} == {None, (1 << 53) + 1}
    assert secrets.find_secrets(docs.filter(F.lit(False)), secrets.fit_secrets(docs.limit(0))).count() == 0


def test_formats_of_rare_secrets_are_learned(spark):
    # Made-up keys in one document of 5,000.
    key = F.concat(F.lit("key AKIA"), F.upper(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16)))
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"),
                                       F.when(F.col("id") % 5000 == 0, key).otherwise("plain words").alias("text"))
    assert "access" in secrets.fit_secrets(docs).formats
