"""Find benchmark questions in documents, also those asked again with other numbers, names or units.

Texts are reduced to templates: numbers, units after a number and names inside a sentence become typed
placeholders. A second template also opens capitalised words that begin a sentence, which may be names too; a
match by either counts. Every window of eight template words of a document is looked up among the benchmark's
windows by hash. Where they meet, the placeholders' contents are compared: a question that was only
re-parameterised replaces a name by the same name throughout, chance matches don't. Windows that go against a
name's most frequent replacement are dropped. Numbers and units change independently of each other. A window
with fewer than ``LEAST_WORDS`` words outside placeholders says nothing once they are refilled, and must be equal.

An item of fewer than eight words must be held word for word, in any case, and as a sentence or line of its own:
short answers such as "yes" stand inside countless sentences.

Defined results: null texts and texts without words match nothing; a repeated item or document matches once.
Texts are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 8
#: Marks before a word whose place a template keeps open.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
#: Mark of other capitalised words: a name's place in the second template, a plain word in the first.
INITIAL = "\x04"
#: Mark between sentences.
BREAK = "\x05"
#: Least share of an item's windows that a document must hold.
LEAST_SHARE = 0.4
LEAST_WORDS = 2
#: Benchmark windows are broadcast up to this number (about 100 bytes each); beyond it, both sides are shuffled.
BROADCAST_WINDOWS = 500_000
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hours minutes seconds days weeks months years "
         "meters metres miles feet inches grams kilograms pounds liters litres dollars euros cents percent")


def normalise(text: Column) -> Column:
    """Lower-case words with single spaces; names, numbers and units start with a control character as their mark."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"\x20(?<=[^.!?\s]\x20)(?=\p{Lu}\p{Ll})", f" {NAME}")
    text = F.regexp_replace(text, rf"(\p{{Lu}})(?<![\p{{L}}\p{{M}}\p{{N}}{NAME}]\p{{Lu}})(?=\p{{Ll}})", f"{INITIAL}$1")
    text = F.regexp_replace(text, r"[.,](?<=[0-9].)(?=[0-9])", "")
    text = F.regexp_replace(text, rf"([0-9])\x20?(?=(?:{UNITS.replace(' ', '|')})\b)", f"$1 {UNIT}")
    text = F.regexp_replace(F.concat(F.lit(" "), F.lower(text)), rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{UNIT}{INITIAL}]+", " ")
    return F.trim(F.regexp_replace(text, r"\x20(?=[0-9])", f" {NUMBER}"))


def _windows(table: DataFrame) -> DataFrame:
    """``table`` with a row for each window of its column ``norm``: where it starts, and its templates' hashes.

    A window that is nearly all placeholders is hashed with its own words, as these must be equal anyway: else every
    window of a table of numbers would meet every such window of the benchmark.
    """
    template = F.regexp_replace("norm", rf"([{NAME}{NUMBER}{UNIT}])[^\x20]+", "$1")
    last = F.size("first") - WINDOW
    exact = F.xxhash64(*[F.get("exact", F.col("at") + i) for i in range(WINDOW)])

    def window(name: str) -> Column:
        words = [F.get(name, F.col("at") + i) for i in range(WINDOW)]
        plain = sum((word > UNIT).cast("int") for word in words)
        return F.when(plain < LEAST_WORDS, exact).otherwise(F.xxhash64(*words))

    return (table.withColumns({"first": F.split(F.translate(template, INITIAL, ""), " "),
                               "second": F.split(F.regexp_replace(template, rf"{INITIAL}[^\x20]+", NAME), " "),
                               "exact": F.split(F.translate("norm", INITIAL + NAME, ""), " ")})
            .withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
            .withColumn("window", F.explode(F.array_distinct(F.array(window("first"), window("second")))))
            .drop("first", "second", "exact"))


def leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          item_column: str = "item_id") -> DataFrame:
    """``doc_id, item_id, share, reworded`` for every benchmark item that a document holds.

    ``share`` is the part of the item's windows found; ``reworded`` tells that placeholders were refilled.
    """
    # Each item is asked as written and in lower case, where no name can be told from other words.
    items = benchmark.select(F.col(item_column).alias("item"), F.explode(F.array(
        normalise(F.col(text_column)), normalise(F.lower(text_column)))).alias("norm")).distinct()
    items = items.withColumn("version", F.xxhash64("norm"))
    asked = _windows(items).select("item", "version", "window", F.col("at").alias("item_at"), _words("norm", "at").alias("item_words"))
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    texts = documents.select(F.col(id_column).alias("doc"), normalise(F.col(text_column)).alias("norm"))
    pairs = F.arrays_zip("item_words", _words("norm", "at").alias("doc_words"))
    filled = F.transform(F.filter(pairs, lambda p: p["item_words"].substr(1, 1).isin(NAME, NUMBER, UNIT, INITIAL)), lambda p: F.struct(
        p["item_words"].substr(1, 1).isin(NAME, INITIAL).alias("name"),
        *[F.translate(p[side], INITIAL + NAME, "").alias(side) for side in ("item_words", "doc_words")]))
    runs = (_windows(texts).join(asked, "window")
            .groupBy("doc", "item", "version", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.collect_set(F.struct("item_at", filled.alias("filled"))).alias("windows")))
    # Conditions on placeholders come after the grouping: within the join they would keep it from being compiled.
    runs = runs.withColumn("windows", F.transform("windows", _judged)).withColumn("windows", F.filter(
        "windows", lambda w: ~w["changed"] | (w["places"] <= WINDOW - LEAST_WORDS)))
    consistent = runs.withColumn("windows", _consistent("windows")).filter(F.size("windows") > 0).select(
        "doc", "item", "version", F.size(F.array_distinct("windows.item_at")).alias("found"),
        F.exists("windows", lambda w: w["changed"]).alias("reworded"))
    sizes = items.groupBy("item").agg(F.max(F.size(F.split("norm", " ")) - (WINDOW - 1)).alias("windows"))
    found = (consistent.groupBy("doc", "item", "version").agg(F.sum("found").alias("found"), F.max("reworded").alias("reworded"))
            .groupBy("doc", "item").agg(F.max("found").alias("found"), F.min("reworded").alias("reworded"))
            .join(sizes, "item")
            .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"),
                    F.least(F.col("found") / F.col("windows"), F.lit(1.0)).alias("share"), "reworded")
            .filter(F.col("share") >= LEAST_SHARE))
    short = benchmark.select(F.col(item_column).alias("item"), normalise(F.lower(text_column)).alias("norm"), _sentences(
        F.col(text_column)).alias("asked")).filter((F.col("norm") != "") & (F.size(F.split("norm", " ")) < WINDOW) & F.col("item").isNotNull())
    short = short.select("item", "asked", F.size(F.split("asked", " ")).alias("length")).distinct()
    counts = {row["length"]: row["count"] for row in short.groupBy("length").count().collect()}
    if not counts:
        return found
    if sum(counts.values()) <= BROADCAST_WINDOWS:
        short = F.broadcast(short)
    whole = documents.select(F.col(id_column).alias("doc"), _sentences(F.col(text_column)).alias("marked"))
    held = _passages(whole, sorted(counts)).join(short, ["asked", "length"]).select("doc", "item").distinct()
    verbatim = held.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), F.lit(1.0).alias("share"), F.lit(False).alias("reworded"))
    return found.unionByName(verbatim).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("reworded").alias("reworded"))


def _sentences(text: Column) -> Column:
    """Lower-case words with single spaces; ``BREAK`` stands before, between and after sentences and lines."""
    text = F.regexp_replace(F.translate(F.lower(F.coalesce(text, F.lit(""))), BREAK, " "), r"[.!?]+(?![\p{L}\p{N}])|[\n\r]+", f" {BREAK} ")
    words = F.regexp_replace(F.concat(F.lit(BREAK), F.lit(" "), text, F.lit(f" {BREAK}")), rf"[^\p{{L}}\p{{M}}\p{{N}}{BREAK}]+", " ")
    return F.regexp_replace(words, rf"{BREAK}(?:\x20{BREAK})+", BREAK)


def _passages(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc, length, asked`` for every run of so many words and breaks that begins and ends with a break."""
    def runs(length: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: (F.get("words", i - 1) == BREAK) & F.coalesce(
            F.get("words", i + length - 2) == BREAK, F.lit(False)))
        return F.transform(starts, lambda i: F.struct(F.lit(length).alias("length"), F.array_join(F.slice("words", i, length), " ").alias("asked")))

    return (texts.select("doc", F.split("marked", " ").alias("words"))
            .select("doc", F.explode(F.concat(*map(runs, lengths))).alias("run")).select("doc", "run.*"))


def _judged(window: Column) -> Column:
    names = F.transform(F.filter(window["filled"], lambda p: p["name"]), lambda p: p.dropFields("name"))
    return F.struct(window["item_at"].alias("item_at"), F.size(window["filled"]).alias("places"), F.array_distinct(names).alias("names"),
                    F.exists(window["filled"], lambda p: p["item_words"] != p["doc_words"]).alias("changed"))


def _consistent(windows: str) -> Column:
    """The windows in which every name has the replacement that it has in most windows."""
    every = F.flatten(F.transform(windows, lambda w: w["names"]))
    pairs = F.array_distinct(every)
    counted = F.transform(pairs, lambda p: F.struct(
        F.size(F.filter(every, lambda q: q == p)).alias("n"), p["doc_words"].alias("doc_words"), p["item_words"].alias("item_words")))
    usual = F.transform(
        F.filter(counted, lambda p: ~F.exists(counted, lambda q: (q["item_words"] == p["item_words"]) & (q > p))),
        lambda p: F.struct(p["item_words"].alias("item_words"), p["doc_words"].alias("doc_words")))
    one_each = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item_words"])))
    return F.when(one_each, F.col(windows)).otherwise(
        F.filter(windows, lambda w: F.size(F.array_except(w["names"], usual)) == 0))


def _words(text: str, at: str) -> Column:
    return F.slice(F.split(text, " "), F.col(at) + 1, WINDOW)
