"""Secrets against Python's regular expressions; all of them are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

from matchform.llm.secrets import find_secrets, mask_secrets, span_list
from tests.llm.rows import documents, odd_texts, words

FORMS = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          lambda m: len(m[2]) >= 6),
         ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]


def known_forms(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, keep) in enumerate(FORMS)
             for m in re.finditer(pattern, text or "") if keep(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def corpus():
    rng = random.Random(7)
    key = lambda n, letters=string.ascii_letters + string.digits: "".join(rng.choice(letters) for _ in range(n))
    texts = odd_texts() + [
        "secret=token: abcdefgh", "token=token=abcdefg", "token=ab token = 'abcdef'", "\U0001f600é API_KEY: \"abc.def-1\" x",
        "AKIA" + "A1" * 7, "AKIA" + "A1" * 8 + "AKIA", "f" * 23 + "g" + "f" * 24, "password:" + "a1" * 20,
        "token=1 " * 500 + "token=123456"]
    planted = {}
    for i in range(40):
        parts = words(rng, 60) + ["internationalisation_of_version_2_names", "order-2024-01-02-item-11111111"]
        if i % 2:
            planted[len(texts)] = key(44)
            parts.insert(rng.randrange(60), planted[len(texts)])
        texts.append(" ".join(parts))
    return texts, planted


def test_known_forms_equal_regular_expressions(spark):
    texts, planted = corpus()
    rows = {r.doc_id: r for r in find_secrets(documents(spark, texts)).withColumn("listed", span_list("base")).collect()}
    assert {i: r.listed for i, r in rows.items()} == {i: known_forms(t) for i, t in enumerate(texts)}
    random_ones = {i: [s.value for s in r.spans if s.kind == "random"] for i, r in rows.items() if i >= len(texts) - 40}
    assert sum(planted.get(i) in found for i, found in random_ones.items()) >= 18
    assert not any(found for i, found in random_ones.items() if i not in planted)


def test_random_keys_of_one_case_are_found(spark):
    rng = random.Random(8)  # the keys and identifiers are made up for the test
    texts, planted = [], {}
    for letters in (string.ascii_lowercase, string.ascii_uppercase):
        for n in (32, 40, 64):
            for _ in range(40):
                planted[len(texts)] = n, "".join(rng.choice(letters + string.digits) for _ in range(n))
                texts.append(f"a {planted[len(texts)][1]} b")
    names = ["internationalisation18ofnames", "customeraccountnumber20240102", "section12paragraph3sentence4"]
    texts += names + [x.upper() for x in names]
    rows = {r.doc_id: [s.value for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    for n, least in ((32, 0.6), (40, 0.7), (64, 0.9)):
        keys = {i: key for i, (size, key) in planted.items() if size == n}
        assert sum(key in rows[i] for i, key in keys.items()) >= least * len(keys)
    assert not any(rows[i] for i in range(len(planted), len(texts)))


def test_one_very_long_string_takes_seconds(spark):
    rng = random.Random(9)  # the strings are made up for the test
    texts = ["".join(rng.choice(letters) for _ in range(500_000)) 
             for letters in ("0123456789abcdef", string.ascii_letters + string.digits + "+/")]
    start = time.monotonic()
    rows = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert rows == {0: ["hex"], 1: ["random"]} and time.monotonic() - start < 60


def test_masking_keeps_rows_and_other_text(spark):
    texts = ["a token=abcdef b", None, "plain", "x password=" + "0123456789abcdef" * 2 + " y"]
    docs = documents(spark, texts)
    out = mask_secrets(docs)
    assert out.columns == docs.columns
    assert [(r.text, r.n_chars) for r in out.orderBy("doc_id").collect()] == [
        ("a [secret] b", 12), (None, None), ("plain", 5), ("x [secret] y", 12)]


def test_empty_table(spark):
    assert find_secrets(documents(spark, ["a"]).limit(0)).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
