import random

from pyspark.sql import functions as F

from stockroom.llm import language, quality
from stockroom.llm.workspace import bounded_sample

WORDS = {"en": "the of and with that from would which have", "de": "der und nicht mit sich auch werden eine für",
         "fr": "le les des dans pour avec être était vous", "es": "el los las para con una como pero está", "fi": "ja on ei että se oli hän mutta kuin"}


def sentence(lang, seed, n=25):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


def test_languages_of_held_out_texts(documents):
    rows = [(i, sentence(list(WORDS)[i % 5], i)) for i in range(500)]
    lang = {i: list(WORDS)[i % 5] for i, _ in rows}
    table = documents(rows, lang=lang)
    model = language.fit(table.filter("doc_id % 2 = 0"), per_language=40)
    assert model.languages == {"germanic": ["de", "en"], "romance": ["es", "fr"], "uralic": ["fi"]} | {
        k: v for k, v in model.languages.items() if k not in ("germanic", "romance", "uralic")}
    found = table.filter("doc_id % 2 = 1").select("lang", language.identify(F.col("text"), model).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["language"] for r in found) >= 0.98 * len(found)
    assert all(0 <= r["f"]["score"] <= 1 for r in found)


def test_every_language_is_learned(documents, prose):
    names = [f"x{i:02d}" for i in range(70)]
    rows = [(i, f"{names[i % 70]} " * 20 + prose(i, 3)) for i in range(700)]
    table = documents(rows, lang={i: names[i % 70] for i, _ in rows})
    model = language.fit(table.filter("doc_id < 630"), total=350)
    found = table.filter("doc_id >= 630").select("lang", language.identify(F.col("text"), model).alias("f")).collect()
    assert sorted(model.families) == names and all(r["lang"] == r["f"]["language"] for r in found)


def test_texts_without_letters_and_without_labels(documents):
    odd = documents([(1, None), (2, ""), (3, "123 _ !?"), (4, sentence("en", 1, 100_000)), (5, "é")])
    model = language.fit(documents([(i, sentence("en", i)) for i in range(20)] + [(90, None)], lang={3: None}))
    found = {r["doc_id"]: r["f"] for r in odd.select("doc_id", language.identify(F.col("text"), model).alias("f")).collect()}
    assert [found[i]["language"] for i in range(1, 6)] == ["und", "und", "und", "en", "en"] and found[1]["score"] == 0
    unlearned = language.fit(documents([]))
    assert odd.select(language.identify(F.col("text"), unlearned).alias("f")).filter("f.language != 'und'").count() == 0


def test_one_bad_passage_decides(documents, prose):
    def text(i):
        words = prose(i, 600).split()
        if i % 3 == 0:
            at = random.Random(i).randrange(500)
            words[at:at + 60] = [w.upper() + "!!" for w in words[at:at + 60]]
        return " ".join(words)

    table = documents([(i, text(i)) for i in range(600)]).withColumn("quality", (F.col("doc_id") % 3 != 0).cast("int"))
    model = quality.fit(table, table.filter("doc_id < 400"))
    found = table.filter("doc_id >= 400").select("quality", quality.score(F.col("text"), model).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == r["quality"] for r in found) >= 0.95 * len(found)


def test_scores_of_odd_texts_and_missing_labels(documents):
    odd = documents([(1, None), (2, ""), (3, "x" * 200_000), (4, "a b")])
    score = lambda model: [r["s"] for r in odd.select(quality.score(F.col("text"), model).alias("s")).collect()]
    none = odd.withColumn("quality", F.lit(None).cast("int"))
    assert score(quality.fit(odd, none)) == [0.5] * 4
    assert score(quality.fit(odd, none.withColumn("quality", F.lit(1)))) == [1.0] * 4
    both = quality.fit(odd, odd.withColumn("quality", (F.col("doc_id") % 2).cast("int")))
    assert all(0 <= s <= 1 for s in score(both))


def test_samples_are_bounded(spark):
    table = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, 'rare', 'common') as label")
    counts = {r["label"]: r["count"] for r in bounded_sample(table, "label", F.col("id"), 500).groupBy("label").count().collect()}
    assert all(400 < n < 600 for n in counts.values()) and len(counts) == 2


def test_many_labels_share_one_total(spark):
    table = spark.range(40_000).selectExpr("id", "if(id < 20000, id % 100, 100 + id % 2) as label")
    counts = {r["label"]: r["count"] for r in bounded_sample(table, "label", F.col("id"), 5000, 10_000).groupBy("label").count().collect()}
    assert len(counts) == 102 and 9000 < sum(counts.values()) < 11_000


def test_number_signs_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ² ① Ⅷ 12", "", "² é", "日")] == [False, False, True, True]
