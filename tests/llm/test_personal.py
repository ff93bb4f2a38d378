"""Personal data against Python's regular expressions; all of it is made up for the test."""

from __future__ import annotations

import random
import re
import time

from matchform.llm.personal import personal_spans, with_personal_data
from tests.llm.rows import documents, odd_texts

CARD = "4111 1111 1111 1111"


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


FORMS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
]


def written_plainly(text):
    return [(kind, *m.span(), m[0]) for kind, pattern, keep in FORMS for m in re.finditer(pattern, text or "") if keep(m[0])]


def test_plain_forms_equal_regular_expressions(spark):
    rng = random.Random(6)
    parts = ["a", "b.c", "@", ".", "-", "+", "1", "25", "256", "007", " ", "(", ")", "é", "x_", "192.168.1.1", CARD, "+1 (555) 010-9999",
             "joe@mail.example", "4", "11"]
    texts = odd_texts() + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(3_000)]
    texts += ["1.2.3.4.5.6.7.8", "x@a.b@c.d", "@a.b@c.d", "a@b.c_d@e.f", "0" * 16, "+12345678" + " " * 50, "\U0001f600 j@k.lm"]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "spans")
    rows = {r.doc_id: r.personal for r in with_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].base] == written_plainly(text), text
        assert set(rows[i].base) <= set(rows[i].spans)


def test_disguises_map_back_to_the_text():
    for before, hidden, plain in [
        ("write to ", "ann (at) mail [dot] example.com", ("email", "ann@mail.example.com")),
        ("write to ", "ann at example dot com", ("email", "ann@example.com")),
        ("é ", "аnn@exаmple​.com", ("email", "ann@example.com")),
        ("call ", "plus four four two oh seven nine four six oh nine five eight", ("phone", "+442079460958")),
        ("call ", "＋４４ ２０ ７９４６ ０９５８", ("phone", "+44 20 7946 0958")),
        ("pay ", "4111​1111 1111 one one one one", ("card", "41111111 1111 1111")),
        ("host ", "one two seven dot zero dot zero dot one", ("ip", "127.0.0.1")),
    ]:
        text = f"j@k.lm {before}{hidden}, then"
        base, spans = personal_spans(text)
        assert [s[3] for s in base] == ["j@k.lm"]
        (kind, start, end, value), = [s for s in spans if s not in base]
        assert (kind, value, text[start:end]) == (*plain, hidden)


def test_plain_prose_stays_clean():
    for text in ["We meet at noon. One, two, three: go!", "It is at home (at last) and the dot is red.", "Room 12 – 14, 3·5 m",
                 "L’été à 20 h 30, page 1 250", "one at a time", "version one two"]:
        assert personal_spans(text) == ([], [])


def test_time_grows_with_length_only():
    for piece in ["1", "1 ", "1.", "a", "a@", "+1 ", "one ", "(at) ", "at ", "é.", "a dot "]:
        start = time.process_time()
        personal_spans(piece * (400_000 // len(piece)))
        assert time.process_time() - start < 5, piece


def test_rows_and_columns_stay(spark):
    docs = documents(spark, ["a@b.cd", "a@b.cd", None])
    out = with_personal_data(docs.union(docs))
    assert out.columns == [*docs.columns, "personal"] and out.count() == 6
    assert with_personal_data(docs.limit(0)).count() == 0
