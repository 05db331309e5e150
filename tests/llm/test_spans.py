"""Personal data and secrets against plain searches. All values are made up for the test."""

from __future__ import annotations

import base64
import json
import re

from repolens.llm.personal_data import classifier, personal_data
from repolens.llm.secret_scan import find_secrets, is_private_key, secret_spans

TEXTS = [
    None,
    "",
    "mail a.b@x-y.example.com_c@d.example or @no.where or me@host, x@y@z.org.",
    "hosts 10.0.0.1.8.8.8.8 and 1.2.3.256 and 010.1.1.255 and 1.2.3",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112, 0000000000000000000000 and 5",
    "call +1 (319) 555-5132 or +49 30 1234 or +12345678901234567 now 😀 +44 20 7946 0958",
    "😀" * 50 + "a@b.example " + "9" * 3000 + " x" * 3000,
]


def _digits(match):
    return re.sub("[^0-9]", "", match)


def _luhn(match):
    total = 0
    for i, figure in enumerate(reversed(_digits(match))):
        value = int(figure) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(m)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
]


def _spans(rows):
    return [(s["kind"], s["start"], s["end"]) for s in rows]


def test_sure_spans_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, sure int")
    for row in personal_data(docs).collect():
        want = [
            (m.start(), order, kind, m.end())
            for order, (kind, pattern, passes) in enumerate(PLAIN)
            for m in re.finditer(pattern, TEXTS[row["doc_id"]] or "")
            if passes(m[0])
        ]
        assert _spans(row["sure"]) == [(k, a, b) for a, _, k, b in sorted(want)]
        assert set(_spans(row["sure"])) <= set(_spans(row["spans"]))


def test_candidates_are_judged_by_shape_and_context(spark):
    texts = ["please call 030 555 0199 today"] * 30 + ["order 12 34 56 78 90 12"] * 30
    texts += ["write to jo [at] mail.example dot com"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: _spans(r["spans"]) for r in personal_data(docs).collect()}
    assert found[0] == [("phone", 12, 24)]
    assert found[30] == []
    assert found[60] == [("email", 9, 37)]
    assert personal_data(docs.limit(0)).count() == 0


def test_agreeing_labelers_are_trusted():
    agree = {"kind": "phone", "shape": 1, "listed": 1, "context": 1, "digits": 10, "count": 50}
    against = {"kind": "phone", "shape": -1, "listed": 0, "context": -1, "digits": 12, "count": 50}
    odds = classifier([agree, against])
    assert odds["shape", "1"] > 0 > odds["shape", "-1"]


def _der(tag, body):
    size = len(body).to_bytes(2)
    return bytes([tag]) + (bytes([len(body)]) if len(body) < 128 else b"\x82" + size) + body


# Built like keys, but of repeated numbers.
NUMBERS = _der(0x30, _der(2, b"\0") + _der(2, b"\x55" * 129) + b"".join(_der(2, bytes([i]) * 40) for i in range(1, 8)))
OPENSSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b""))
OPENSSH += (1).to_bytes(4) + b"".join(len(x).to_bytes(4) + x for x in (b"p" * 51, b"s" * 136))


def test_keys_are_confirmed_by_their_structure():
    assert is_private_key(NUMBERS) and is_private_key(OPENSSH)
    assert not is_private_key(NUMBERS[:-1]) and not is_private_key(NUMBERS + b"\0")
    assert not is_private_key(OPENSSH[:-1])
    public = _der(0x30, _der(0x30, _der(6, b"\x2a\x03")) + _der(3, b"\0" + b"k" * 60))
    assert not is_private_key(public)


def test_encoded_secrets_are_reported_and_look_alikes_are_not():
    key = base64.b64encode(NUMBERS).decode()
    lines = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    other = base64.urlsafe_b64encode(json.dumps({"typ": "none"}).encode()).decode().rstrip("=")
    text = f"k\n{lines}\nthen {NUMBERS.hex()} and {head}.abc.def, {other}.abc.def {'A' * 80}"
    kinds = [kind for kind, _, _ in find_secrets(text)]
    assert kinds == ["key", "hex", "key", "token"]
    assert [text[a:b] for k, a, b in find_secrets(text) if k == "key"] == [lines, NUMBERS.hex()]


def test_keys_are_found_whatever_the_length_of_their_last_line():
    # Made-up keys of repeated numbers.
    for extra in range(48):
        numbers = [b"\0", b"\x55" * 129, *(bytes([i]) * 40 for i in range(1, 7)), b"\x07" * (40 + extra)]
        key = base64.b64encode(_der(0x30, b"".join(_der(2, x) for x in numbers))).decode()
        for newline in ("\n", "\r\n"):
            lines = newline.join(key[i : i + 64] for i in range(0, len(key), 64))
            for after in ("-----END PRIVATE KEY-----", "then", ""):
                text = f"-----BEGIN PRIVATE KEY-----{newline}{lines}{newline}{after}"
                assert [text[a:b] for k, a, b in find_secrets(text) if k == "key"] == [lines]


def test_plain_secrets_keep_their_matches(spark):
    text = "secret: token: abcdefghijklmnop PASSWORD='0123456789ab' AKIAABCDEFGHIJKLMN 😀 " + "f" * 16
    texts = [None, "", text, "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    found = {r["doc_id"]: _spans(r["spans"]) for r in secret_spans(docs).collect()}
    at = [text.index(x) for x in ("PASSWORD", "AKIA", "f" * 16)]
    assert found == {
        0: [],
        1: [],
        2: [("assign", at[0], at[0] + 22), ("access", at[1], at[1] + 18), ("hex", at[2], at[2] + 16)],
        3: [],
    }
