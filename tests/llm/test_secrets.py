"""All credentials here are made up."""

import re

from stockroom.llm import secrets

ASSIGN = re.compile(secrets.PATTERNS["assign"][0].replace("(?i:", "(?:").replace("\\x20", " "), re.I | re.A)
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


TEXTS = ["", "plain words only", f"é token = '{HEX}' then {KEY}", "password: token: abcdefgh", "PASSWD=short api-key=abcdef",
         "Secret:abcdef.ghi secret = tiny, apikey: 123456", f"{KEY}x AKIA123 {HEX[:23]} {HEX}g{HEX}", "𝄞 token=abcdefg 𝄞 token=hijklmn",
         "ſecret=abcdefgh toKen=abcdefgh", "word " * 50_000 + "token=abcdefgh"]


def test_base_spans_match_a_plain_scan(documents):
    found = secrets.scan(documents(list(enumerate(TEXTS)))).collect()
    assert {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 3] for r in found} == {
        i: base_spans(t) for i, t in enumerate(TEXTS)}


def test_owners_tell_examples_from_live_values(documents):
    sample, own = "sample12345678901234567890", "own12345678901234567890xyz"
    rows = [(i, f"see {sample} here") for i in range(5)] + [(9, f"see {own} here")]
    found = secrets.scan(documents(rows, source={i: f"s{i}" for i in range(10)}))
    assert {r["doc_id"]: len(r["spans"]) for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 9: 1}


def test_examples_repeated_by_one_owner_are_not_live(documents):
    sample, own = "sample12345678901234567890", "own12345678901234567890xyz"
    often, few = range(secrets.MOST_HOLDERS + 1), range(1000, 1000 + secrets.MOST_HOLDERS)
    rows = [(i, f"see {sample} and token = published1") for i in often] + [(i, f"see {own} here") for i in few]
    found = {r["doc_id"]: [s["live"] for s in r["spans"]] for r in secrets.scan(documents(rows)).collect()}
    assert found == {i: [False] for i in often} | {i: [True] for i in few}


def test_a_token_on_a_small_part_of_a_large_site_is_live(documents):
    leaked, pages = "own12345678901234567890xyz", 150
    rows = [(i, f"see {leaked} here" if i < pages else "clean") for i in range(pages * 101)]
    found = secrets.scan(documents(rows)).filter("size(spans) > 0")
    assert found.filter("spans[0].live").count() == pages


def test_masking_removes_values_and_nothing_else(documents):
    copied = {i: f"token = abcdefgh{i}" for i in range(3)} | {i: "token = published1" for i in range(10, 14)}
    rows = list(copied.items()) + [(20, None), (21, "clean text"), (22, f"a {HEX} b {KEY}. c"), (22, f"a {HEX} b {KEY}. c")]
    masked = secrets.mask(documents(rows, source={i: f"s{i}" for i in range(30)}))
    assert masked.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = sorted((r["doc_id"], r["text"]) for r in masked.collect() if r["text"] is not None)
    assert texts == [(0, "token = [credential]"), (1, "token = [credential]"), (2, "token = [credential]"),
                     *[(i, "token = [example]") for i in range(10, 14)], (21, "clean text"),
                     *[(22, "a [credential] b [credential]. c")] * 2]
    assert masked.filter("text is null").count() == 1


def test_null_columns_and_empty_table(documents, spark):
    nulls = spark.createDataFrame([(None, "token=abcdefgh", None)], "doc_id long, text string, source string")
    assert len(secrets.scan(nulls).first()["spans"]) == 1
    assert secrets.mask(nulls).first()["text"] == "token=[credential]"
    assert secrets.scan(documents([])).count() == 0


def test_masking_keeps_columns_of_any_name(spark):
    names = ["_id", "_row_id", "id", "key", "hidden", "row", "text_key"]
    table = spark.createDataFrame([(1, "token=abcdefgh", "s", *names)], ["doc_id", "text", "source", *names])
    assert tuple(secrets.mask(table).first()) == (1, "token=[credential]", "s", *names)
