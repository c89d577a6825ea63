"""The lexicon on made-up insults: learning, disguised spellings, exceptions and odd texts."""

import random

import pytest
from pyspark.sql import functions as F

from stockroom.llm import toxicity


@pytest.fixture(scope="module")
def corpus(documents):
    """Every third text insults with a made-up word; some harmless texts name a made-up animal, the blorgus fish."""
    def text(i):
        rng = random.Random(i)
        words = ["".join(rng.choices("aeioumnprst", k=rng.randint(3, 6))) for _ in range(rng.randint(20, 300))]
        at = rng.randrange(len(words))
        return " ".join(words[:at] + ([rng.choice(["blorgus", "zwackel"])] if i % 3 == 0 else ["blorgus fish"] if i % 18 == 1 else []) + words[at:])

    return documents([(i, text(i)) for i in range(900)]).withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))


def scores(table, lexicon):
    return {r["doc_id"]: r["s"] for r in table.select("doc_id", toxicity.score(F.col("text"), lexicon).alias("s")).collect()}


@pytest.fixture(scope="module")
def lexicon(corpus):
    return toxicity.fit(corpus, corpus.filter("doc_id < 600"))


def test_held_out_texts(corpus, lexicon):
    found = scores(corpus.filter("doc_id >= 600"), lexicon)
    assert sum((s >= 0.7) == (i % 3 == 0) for i, s in found.items()) >= 0.98 * len(found)
    assert set(lexicon.terms) >= {toxicity.fold(w).strip() for w in ("blorgus", "zwackel")}
    assert "biorgus fish" in lexicon.exceptions


def test_disguised_spellings_and_exceptions(documents, lexicon):
    disguised = ["you ZWACKEL!", "you zw4ck3l", "you zwаckеl", "you zwäckél", "you ｚｗａｃｋｅｌ", "you zwac­kel", "you.zwacke1,"]
    harmless = ["you zwackels", "a blorgus fish", "zw ackel"]
    found = scores(documents(list(enumerate(disguised + harmless))), lexicon)
    assert [s >= 0.7 for _, s in sorted(found.items())] == [True] * len(disguised) + [False] * len(harmless)


def test_length_counts(documents, lexicon):
    found = scores(documents([(1, "you zwackel"), (2, "you zwackel " + "word " * 100_000)]), lexicon)
    assert found[1] > found[2]


def test_odd_texts_and_missing_labels(documents, corpus, lexicon):
    odd = documents([(1, None), (2, ""), (3, " 12 !"), (4, "x" * 300_000)])
    found = scores(odd, lexicon)
    assert len(set(found.values())) == 1 and found[1] < 0.5
    none = odd.withColumn("toxic", F.lit(None).cast("int"))
    assert all(s < 1e-9 for s in scores(odd, toxicity.fit(odd, none)).values())
    assert all(s > 1 - 1e-9 for s in scores(odd, toxicity.fit(odd, none.withColumn("toxic", F.lit(1)))).values())


def test_own_entries(documents, corpus):
    own = toxicity.fit(corpus, corpus, terms={"Quargel": 5.0}, exceptions=("quargel cheese",))
    found = scores(documents([(1, "what a quargel"), (2, "some quargel cheese")]), own)
    assert found[1] >= 0.7 > found[2]
