"""The text scans against plain versions of themselves, and each one's own method."""

from __future__ import annotations

import base64
import json

from llm import plain_scans as plain
import pytest

from siteward.llm import decontamination, host_rules, license_search, personal_data, secret_scan


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def test_confirmed_secrets():
    # Keys and tokens made up for the test, with random-looking but meaningless contents.
    rsa = der(0x30, der(2, b"\0"), *(der(2, bytes([7 + i]) * 40) for i in range(8)))
    text = base64.b64encode(rsa).decode()
    wrapped = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
    assert secret_scan.secret_spans(f"é {text} end") == [(2, 2 + len(text), "key")]
    assert secret_scan.secret_spans(f"x\n{wrapped}\nend") == [(2, 2 + len(wrapped), "key")]
    assert (4, 4 + 2 * len(rsa), "key") in secret_scan.secret_spans(f"key {rsa.hex()}!")
    broken = base64.b64encode(rsa[:-60] + b"\xff" * 60).decode()
    assert secret_scan.secret_spans(f" {broken} ") == []

    def part(value) -> str:
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    token = f"{part({'alg': 'HS256'})}.{part({'sub': '1'})}.{'A' * 43}"
    assert secret_scan.secret_spans(f"a {token}") == [(2, 2 + len(token), "signed")]
    assert secret_scan.secret_spans(f"a {part({'typ': 'JWT'})}.{part({'sub': '1'})}.{'A' * 43}") == []
    fields = [b"none", b"none", b""]
    openssh = b"openssh-key-v1\0" + b"".join(len(f).to_bytes(4) + f for f in fields) + (1).to_bytes(4) + b"".join(
        len(f).to_bytes(4) + f for f in [b"p" * 50, b"q" * 90])
    coded = base64.b64encode(openssh).decode()
    assert [s[2] for s in secret_scan.secret_spans(coded)] == ["key"]
    assert secret_scan.secret_spans(coded[:-8]) == []


def test_keys_in_lists_and_files():
    # Keys made up for the test, with random-looking but meaningless contents.
    def openssh(fill: bytes) -> bytes:
        fields = [b"none", b"none", b"", None, fill * 50, fill * 91]
        return b"openssh-key-v1\0" + b"".join((1).to_bytes(4) if f is None else len(f).to_bytes(4) + f for f in fields)

    def rsa(fill: int) -> bytes:
        return der(0x30, der(2, b"\0"), *(der(2, bytes([fill + i]) * 40) for i in range(8)))

    for keys in ([rsa(7), rsa(20), rsa(33)], [openssh(b"p"), openssh(b"q"), openssh(b"r")]):
        coded = [base64.b64encode(k).decode() for k in keys]
        for gap in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
            wrapped = [gap.join(c[i : i + 64] for i in range(0, len(c), 64)) for c in coded]
            text = "keys:" + gap + gap.join(wrapped) + gap + "end"
            found = [text[a:b] for a, b, kind in secret_scan.secret_spans(text) if kind == "key"]
            assert found == wrapped, gap
        broken = coded[0][:-80]
        assert [s[2] for s in secret_scan.secret_spans(f"{broken}\n{coded[1]}")] == ["key"]


def test_encoded_key_files_and_further_keys():
    # Keys made up for the test, with random-looking but meaningless contents.
    numbers = [der(2, bytes([9 + i]) * 40) for i in range(8)]
    algorithm = der(0x30, der(6, b"\x2a\x86\x48"), der(0x30, der(4, b"salt")))
    keys = {
        "rsa": der(0x30, der(2, b"\0"), *numbers),
        "dsa": der(0x30, der(2, b"\0"), *numbers[:5]),
        "encrypted": der(0x30, algorithm, der(4, bytes(range(200)))),
    }
    for name, key in keys.items():
        coded = base64.b64encode(key).decode()
        assert [x[2] for x in secret_scan.secret_spans(f"key {coded} end")] == ["key"], name
        damaged = base64.b64encode(key[:-9]).decode()
        assert secret_scan.secret_spans(f"key {damaged} end") == [], name
        for body, kinds in ((coded, ["key"]), (damaged, [])):
            file = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(body[i : i + 64] for i in range(0, len(body), 64)) + "\n-----END PRIVATE KEY-----\n"
            twice = base64.b64encode(file.encode()).decode()
            text = f"data:\n  tls.key: {twice}\n  other: {twice}\n"
            found = secret_scan.secret_spans(text)
            assert [text[a:b] for a, b, _ in found] == [twice] * 2 * len(kinds), name
    assert secret_scan.secret_spans(base64.b64encode(b"-----BEGIN LETTER-----\nDear all").decode()) == []


def test_revealing_terms(spark):
    # Made-up people: "zanzibar" only ever stands by one address, "the" stands everywhere.
    filler = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    rows = [(i, f"the {w} wrote from Zanzibar to jo@example.org the {w}") for i, w in enumerate(filler)]
    rows += [(100 + i, f"the {w} wrote to many from the town {i}") for i, w in enumerate(filler * 10)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.terms for r in personal_data.term_findings(documents).collect()}
    assert set(found) == set(range(6))
    assert {(t.value, t.kind) for terms in found.values() for t in terms} == {("zanzibar", "remove")}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(documents).collect()}
    assert clean[0] == "the alpha wrote from  to <email> the alpha"
    assert clean[100] == rows[6][1]


def marked_words(spark, texts: list[str]) -> dict[int, set[str]]:
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: {t.value for t in r.terms} for r in personal_data.term_findings(documents).collect()}


def test_revealing_terms_of_rare_values(spark):
    # Made-up people: one address stands in a single text, the other in two.
    plain = [f"they wrote to many from town about item {i % 7} {i}" for i in range(100)]
    texts = ["they wrote to jo@example.org from Zanzibar", "they wrote to al@example.org about Quito",
             "many wrote to al@example.org from Quito"]
    # Far from the address, and in a text without it.
    far = ["they wrote to em@example.org " + "about many from town " * 20 + "Oslo", "many wrote about Oslo"]
    found = marked_words(spark, texts + far + plain)
    assert found == {0: {"zanzibar"}, 1: {"quito"}, 2: {"quito"}, 3: {"oslo"}, 4: {"oslo"}}
    # Copies of a text don't change what its words reveal.
    copied = marked_words(spark, texts + far + plain + texts * 13)
    assert {i: copied.get(i) for i in range(5)} == found
    assert len(copied) == 5 + 13 * len(texts)


def test_unrelated_texts_reveal_nothing_more(spark):
    # Made-up texts: "ferry" stands in twelve texts, one of which has an address.
    texts = ["they wrote to jo@example.org about the ferry from Zanzibar"] + [f"the ferry left town {i}" for i in range(11)]
    plain = [f"they wrote about the item to the town {i} from {i}" for i in range(3000)]
    few, many = marked_words(spark, texts + plain[:60]), marked_words(spark, texts + plain)
    assert few == many == {0: {"zanzibar"}}


def test_many_findings_in_one_text(spark):
    # Made-up addresses; each is found at its place, in time that grows with their number.
    text = " ".join(f"é{i} u{i}@mail.example.org" for i in range(20000))
    row = personal_data._scanned(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert len(row.email) == 20000 and len(row.rest) == len(text) and "@" not in row.rest
    assert all(text[s.start : s.end] == s.value for s in row.email)


def test_many_notices_in_one_text():
    # Each is found at its own place, with its own errors, and in time that grows with their number.
    one = "released undr the mit licence {} all rights resxrved"
    text = " " + " ".join(one.format(i) for i in range(5000)) + " "
    found = license_search.fuzzy_notices(text)
    assert [label for _, _, label, _ in found] == ["mit", "reserved"] * 5000
    short = license_search.fuzzy_notices(" " + one.format(1000) + " ")
    assert {(text[a:b], n) for a, b, _, n in found[2000:2002]} == {(f" {one.format(1000)} "[a:b], n) for a, b, _, n in short}


def test_many_names_in_one_text(spark):
    frame = spark.createDataFrame([(1, "mit license é " * 50000)], "doc_id bigint, text string")
    names = license_search.find_licenses(frame).first().names
    assert [n.start for n in names] == list(range(0, 150000, 3))


@pytest.mark.parametrize("notice, label", license_search.NOTICES)
def test_notices_with_errors(notice, label):
    errors = len(notice) // license_search.CHARACTERS_PER_ERROR
    step = len(notice) // errors
    changed = list(notice)
    for i in range(errors):
        changed[i * step + step // 2] = "#"
    spaced = f" some text before {''.join(changed)} and after "
    assert (label, errors) in {(found, n) for _, _, found, n in license_search.fuzzy_notices(spaced)}
    assert license_search.fuzzy_notices(f" {notice[::-1]} ") == []


def test_notice_before_a_better_match():
    found = license_search.fuzzy_notices(" all rihts reserved all rights reserved all rigts reserved ")
    assert [(start, errors) for start, _, _, errors in found] == [(1, 1), (20, 0), (40, 1)]


def test_hosts(spark):
    good = " ".join(f"word{i}" for i in range(40))
    bad = good.replace(" ", " $$$ ")
    rows = [(i, bad if i % 10 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good if i % 10 else bad, f"good{i % 5}") for i in range(500)]
    rows += [(5000, bad, "small"), (5001, good, "small2"), (5002, bad, None)]
    verdicts = by_id(host_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert len(verdicts) == len(rows)
    assert {i for i, row in verdicts.items() if not row.kept} == set(range(200))


def test_hosts_with_repeated_lines(spark):
    def page(i: int) -> str:
        menu = ["start page of the site", "terms of use and privacy"] * 6
        return "\n".join(f"{line}\nunique {i} {n}" for n, line in enumerate(menu))

    rows = [(i, page(i), "menus") for i in range(50)]
    rows += [(100 + i, "\n".join(f"line {i} {n} of the text" for n in range(12)), f"plain{i % 5}") for i in range(100)]
    verdicts = by_id(host_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert not any(row.base_failed for row in verdicts.values())
    assert {i for i, row in verdicts.items() if row.host_failed} == set(range(50))


@pytest.mark.parametrize("job", [
    secret_scan.secrets_per_document, personal_data.personal_data_per_document, license_search.licenses_per_document,
    host_rules.judged_documents, decontamination.contaminated_documents,
])
def test_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
