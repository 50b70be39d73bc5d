"""Secret spans against Python's own regular expressions. All credentials here are made up."""

import hashlib
import re

from contrail.llm.queries import document_secrets
from contrail.llm.secret_scan import secret_spans

SINGLE = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]


def single_spans(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(SINGLE):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def listed(spans):
    return ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in spans)


def test_secrets_of_the_corpus(spark, data_dir, documents):
    got = {r.doc_id: r for r in document_secrets(spark, f"{data_dir}/sf0.01").collect()}
    assert len(got) == len(documents)
    for d in documents:
        want, row = single_spans(d.text), got[d.doc_id]
        assert row.base_sha256 == hashlib.sha256(listed(want).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[2] == k for s in want) for k, *_ in SINGLE)
        assert set(filter(None, listed(want).split(","))) <= set(row.spans.split(","))
    assert any(r.n_assign for r in got.values())


def kinds(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    return [(s.kind, text[s.start : s.stop]) for s in secret_spans(docs).first().spans]


def test_parts_are_reported_together_only(spark):
    identifier, key = "AKIA" + "Q7" * 8, "wJalr/XU" * 5
    assert kinds(spark, f"𝔸é {key} and no more") == []
    assert kinds(spark, f"𝔸é {identifier}: {key}.") == [("access", identifier), ("key", key)]
    assert kinds(spark, f"{identifier} {'far ' * 80}{key}") == [("access", identifier)]
    server, secret = "postgres://db.example.org/app", "password=correcthorsebattery"
    assert kinds(spark, f"login: ann\n{server}") == []
    assert kinds(spark, f"{server} login: ann {secret}") == [
        ("endpoint", server), ("login", "login: ann"), ("assign", secret)
    ]
    assert [k for k, _ in kinds(spark, f"{server} {identifier} {secret}")] == ["endpoint", "access", "assign"]
    assert [k for k, _ in kinds(spark, f"{server} {identifier} {key}")] == ["endpoint", "access", "key"]
    assert kinds(spark, f"{server} login: ann {key}") == []
    assert [k for k, _ in kinds(spark, f"{server} {secret}")] == ["assign"]


def test_key_assigned_without_blanks(spark):
    identifier, key = "AKIA" + "Q7" * 8, "wJalr/XU" * 5
    settings = f"AWS_ACCESS_KEY_ID={identifier}\nAWS_SECRET_ACCESS_KEY={key}\n"
    assert kinds(spark, settings) == [("access", identifier), ("key", key)]
    assert kinds(spark, f"AWS_SECRET_ACCESS_KEY={key}") == []


def test_settings_file(spark):
    """Made-up settings: a login and a password by name, and an address with both inside."""
    login, secret, server = "USER=app", "PASSWORD=correcthorsebattery", "postgres://db.example.org/app"
    assert kinds(spark, f"DB_{login}\nDB_{secret}\nDATABASE_URL={server}\n") == [
        ("login", login), ("assign", secret), ("endpoint", server)
    ]
    whole = "postgres://ann:tr0ub4dor@db.example.org/app"
    assert kinds(spark, f"see {whole} and https://example.org:8080/ann") == [("address", whole)]


def test_short_values_take_part_in_matching(spark):
    text = "password=token: abcdefghijklmnop " + "AKIAAKIA" + " deadbeef" * 3 + " 0123456789abcdef0"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert [tuple(s) for s in secret_spans(docs).first().spans] == single_spans(text)


def test_secrets_of_odd_rows(spark, odd_documents, no_documents):
    assert secret_spans(no_documents).count() == 0
    assert [r.spans for r in secret_spans(odd_documents).collect()] == [[]] * odd_documents.count()
    many = "token=abcdefghijkl " * 3000
    repeated = spark.createDataFrame([(1, many), (1, many), (None, many)], "doc_id bigint, text string")
    assert all([tuple(s) for s in r.spans] == single_spans(many) for r in secret_spans(repeated).collect())
