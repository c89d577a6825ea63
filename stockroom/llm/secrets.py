"""Find credentials in texts and tell live ones from copied examples by who else holds them.

Three patterns find credentials: assignments to a secret's name, access key ids and long hexadecimal
strings. Other long mixed tokens are candidates. Every value is hashed and counted over the whole corpus by
distinct documents and distinct owners: a value that several owners hold, or a good part of its owner's many
documents, is a copied example, any other looks live. Candidates that look live become findings too.

Spans count code points, end exclusive. Defined results: a null text is an empty one without findings; a null
owner is an owner of its own; exactly repeated rows are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stockroom.llm.workspace import Workspace

#: Patterns in the order in which their kinds are listed; the value is the group named in the second place.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0),
    "token": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0),
}
KINDS = list(PATTERNS)
LEAST_ASSIGNED = 6
#: A value held by more owners than this is a copied example.
MOST_OWNERS = 2
#: So is a value in more documents than this, if they are also this share of all that its owners have: one site can
#: repeat an example on every page, while a token that leaked into many pages of a large site is still live.
MOST_HOLDERS, MOST_SHARE = 100, 0.01


def spans(text: Column, kind: str) -> Column:
    """Array of ``struct<start, kind, end, value>`` of a pattern's leftmost non-overlapping matches."""
    pattern, group = PATTERNS[kind]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.cast("long").alias("end"), part["value"].alias("value"))
        return F.struct(end.cast("long").alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step,
                        lambda state: state["spans"])
    least = LEAST_ASSIGNED if kind == "assign" else 1
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(empty)


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         owner_column: str = "source") -> DataFrame:
    """``doc_id, text_key, spans`` for each document, spans as ``struct<start, kind, end, value, live>`` in order.

    Texts are scanned once: what is found is written to the shared checkpoint folder and read for counting and
    for judging. Only values, never texts, are shuffled; documents are counted per value and owner first, so a
    value that a third of all rows hold costs no large task there.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = Workspace(documents.sparkSession, "secrets").write(documents.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[spans(text, kind) for kind in KINDS]).alias("spans")), "found")
    each = found.select("doc_id", "text_key", "owner", F.explode_outer("spans").alias("span")).withColumn(
        "value_key", F.coalesce(F.sha2("span.value", 256), F.hex(F.xxhash64("doc_id"))))  # no key that all others share
    owned = found.groupBy("owner").agg(F.count("*").alias("owned"))
    holders = (each.filter("span is not null").groupBy("value_key", "owner").agg(F.count_distinct("doc_id").alias("holders"))
               .join(owned, "owner").groupBy("value_key")
               .agg(F.count("*").alias("owners"), F.sum("holders").alias("holders"), F.sum("owned").alias("owned")))
    example = (F.col("owners") > MOST_OWNERS) | (
        (F.col("holders") > MOST_HOLDERS) & (F.col("holders") >= MOST_SHARE * F.col("owned")))
    judged = each.join(holders.select("value_key", (~example).alias("live")), "value_key", "left").select(
        "doc_id", "text_key", F.when(F.col("span").isNotNull(), F.struct(
            "span.start", "span.kind", "span.end", "span.value", "live")).alias("span"))
    listed = judged.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    is_token = lambda s: s["kind"] == KINDS.index("token")
    taken = F.transform(F.filter("spans", lambda s: ~is_token(s)), lambda s: s["end"])
    return listed.withColumn("taken", taken).withColumn("spans", F.filter(
        "spans", lambda s: ~is_token(s) | (s["live"] & ~F.array_contains("taken", s["end"])))).drop("taken")


def describe(spans_column: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         owner_column: str = "source") -> DataFrame:
    """``documents`` with every secret value replaced: ``[credential]`` if it looks live, else ``[example]``.

    The name it is assigned to stays. Texts without findings stay as they are, nulls included.
    """
    hidden = (scan(documents, id_column, text_column, owner_column)
              .select("doc_id", "text_key", F.transform("spans", lambda s: F.struct(
                  (s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end"), s["live"].alias("live"))).alias("hidden"))
              .filter(F.size("hidden") > 0))
    text = F.col("row")[text_column]
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(s["start"] - state["at"], F.lit(0)).cast("int"))
        name = F.when(s["live"], "[credential]").otherwise("[example]")
        return F.when(s["end"] <= state["at"], state).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(state["parts"], F.when(s["start"] < state["at"], F.array().cast("array<string>")).otherwise(F.array(gap, name))).alias("parts")))

    masked = F.aggregate(F.array_sort("hidden"), start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(id_column).alias("id"),
                            F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("key"))
    new_text = F.when(F.col("hidden").isNull(), text).otherwise(masked)
    return rows.join(hidden, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left").select(
        *[(new_text if c == text_column else F.col("row")[c]).alias(c) for c in documents.columns])
