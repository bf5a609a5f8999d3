"""Secret scanning.  All credentials here are made up for the tests."""

import hashlib
import random
import re

import pytest

from hourlake.llm.secrets import KINDS, find_secrets, known_spans, redact

KEY = "AKIA" + "QX7" * 5
RANDOM_KEY = "".join(random.Random(5).choices("ABCDEFGHJKMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=40))


def plain_spans(text):
    """The known forms by their definition: match, then drop what is too short."""
    found = []
    for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text,
    ):
        if len(m[2]) >= 8:
            found.append((m.start(), m.end(), 0))
    found += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_known_forms():
    parts = [
        "token=", "secret", ": ", "PassWord = '", "api_key", "APIKEY=", "abcdefgh", "abc", KEY, "AKIA", "0123456789abcdef" * 2,
        " ", "é", "=", '"', "ſ", "K", "AKIAB", "deadbeef", "\n", "toKen:",
    ]
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert known_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, f"é {KEY} and password = hunter2hunter2 twice {KEY}", "a"),
        (2, f"connect with private_key: {RANDOM_KEY} now", "a"),
        (3, "the private_key: connection_connection_connection is a name", "a"),
        (4, None, None),
        (5, "", "b"),
        (6, "plain words only", "b"),
        (6, "plain words only", "b"),
        (None, f"token=token={KEY}", "b"),
        (7, "the private_key: connection_connection_connection is a name", "a"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


def test_novel_values(docs):
    rows = find_secrets(docs).collect()
    assert len(rows) == 9
    kinds = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in rows}
    assert kinds[1] == ["access", "assign", "access"]
    assert kinds[2] == ["novel"]
    assert kinds[3] == kinds[4] == kinds[5] == kinds[6] == kinds[7] == []


@pytest.mark.parametrize("form", ['key = "{}"', '{{"key": "{}"}}', "Key : {}"])
def test_plain_key_is_a_sensitive_name(spark, form):
    docs = spark.createDataFrame([(1, "set " + form.format("Zq81LmPx93TbVw07RkYd"))], "doc_id long, text string")
    assert redact(docs).first().text == "set " + form.format("[secret]")


@pytest.mark.parametrize(
    "form",
    ['password => "{}"', 'token_value = "{}"', 'client_secret_v2: "{}"', "<password>{}</password>", "Authorization: Basic {}",
     "authorization: bearer {}", 'config["secret_name"] = "{}"'],
)
def test_secret_names_in_any_notation(spark, form):
    key = "Zq81LmPx93TbVw07RkYd"
    rows = [(1, form.format(key)), (2, f"see {key}: " + form.format(key)), (3, form.format(key))]
    out = redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {i: text.replace(form.format(key), form.format("[secret]")) for i, text in rows}


def test_identifiers_are_no_secrets(spark):
    names = ["calculateRequestFingerprint", "DefaultAuthenticationProviderFactory", "customer_order_reference_number",
             "Rindfleischetikettierung"]
    rows = [(i, f"auth_signature = {name}; // {name[:12]}") for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, redact(docs).collect())) == rows


def test_columns_may_have_any_names(spark):
    docs = spark.createDataFrame([(1, f"token={KEY}", "a", "b", "c")], "doc_id long, text string, row string, _row string, Spans string")
    assert tuple(redact(docs).first()) == (1, "[secret]", "a", "b", "c")


def test_redaction(docs):
    out = redact(docs)
    assert out.columns == docs.columns
    text = {r.doc_id: r.text for r in out.collect()}
    assert out.count() == 9
    assert text[1] == "é [secret] and [secret] twice [secret]"
    assert text[2] == "connect with private_key: [secret] now"
    assert text[None] == "[secret]"
    assert text[4] is None and text[6] == "plain words only"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(empty).count() == redact(empty).count() == 0
