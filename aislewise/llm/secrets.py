"""Secret scans with a ledger of the contents already scanned.

Every version of every document is addressed by the SHA-256 of its text.  The
ledger records which rules have been applied to which content, and what they
found.  A scan applies a rule only to contents it has not seen, once for all
copies, and joins the findings back to all documents.  A changed rule counts as
a new one.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.files import exists, work_dir


class Rule(NamedTuple):
    """A kind of secret: leftmost matches of ``pattern`` that do not overlap,
    of which those count whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A shorter run of these characters can't hold a longer one, so the length
    # may as well stand in the pattern.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

FINDINGS = "array<struct<start:int,place:int,end:int,rule:string>>"


def spans(text: Column, rule: Rule, place: int) -> Column:
    """Where a rule matches: an array of (start, place of the rule, end, rule
    version), in characters from 0, end exclusive.  What lies between matches
    gives their positions."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    counted = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("skip"), F.transform(matches, F.length).alias("size"),
                         F.transform(counted, F.length).alias("counted"))
    empty = F.array().cast(FINDINGS)

    def step(done, x):
        start = done["at"] + x["skip"]
        found = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), (start + x["size"]).alias("end"),
                                 F.lit(rule.version).alias("rule"))).cast(FINDINGS)
        return F.struct((start + x["size"]).alias("at"),
                        F.when(x["counted"] >= rule.least, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"))

    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), walked).otherwise(empty)


def scan_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger (a Parquet folder, made if absent) up to date with the
    contents of ``docs`` (``doc_id``, ``text``) and return ``blob_id`` and
    ``findings`` for each content in which the ``rules`` found something.

    Rows are only ever added; a run that is repeated or broken off loses and
    doubles nothing.
    """
    spark, versions = docs.sparkSession, [r.version for r in rules]
    contents = addressed(docs).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    todo = contents.groupBy("blob_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = F.array(*map(F.lit, versions))
    if exists(spark, ledger):
        seen = (spark.read.parquet(ledger).groupBy("blob_id")
                .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
        todo = todo.join(seen, "blob_id", "left").select(
            "blob_id", "doc_id", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")
        ).where(F.size("rules") > 0)
    else:
        todo = todo.withColumn("rules", wanted)
    # One document stands for all copies.  Its text is not sorted: the ids,
    # the much smaller side, are hashed.
    text = contents.join(todo.hint("shuffle_hash"), ["blob_id", "doc_id"]).select("blob_id", "rules", "text")
    found = [F.when(F.array_contains("rules", r.version), spans(F.col("text"), r, k)).otherwise(F.array().cast(FINDINGS))
             for k, r in enumerate(rules)]
    text.select("blob_id", "rules", F.concat(*found).alias("findings")).write.mode("append").parquet(ledger)
    current = F.filter("findings", lambda x: x["rule"].isin(versions))
    return (spark.read.parquet(ledger).select("blob_id", current.alias("findings")).where(F.size("findings") > 0)
            .groupBy("blob_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))


def addressed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` never null, and the address of its content."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("text", text).withColumn("blob_id", F.unhex(F.sha2(text, 256)))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with ``findings``, an array of (start, place, end,
    rule) in order of place in the text; empty if there are none, also for a
    null or empty text.  Earlier columns ``findings`` and ``blob_id`` go."""
    docs = docs.drop("findings", "blob_id")
    found = scan_ledger(docs.select("doc_id", "text"), ledger, rules)
    own = docs.withColumn("blob_id", F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)))
    return own.join(found, "blob_id", "left").select(
        *[own[c] for c in docs.columns], F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def masked_text(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with each finding replaced; overlapping ones become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done, x):
        between = text.substr(done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
        return F.when(x["start"] >= done["at"], F.struct(
            x["end"].alias("at"), F.concat(done["parts"], F.array(between, F.lit(mask))).alias("parts"))).otherwise(
            F.struct(F.greatest(done["at"], x["end"]).alias("at"), done["parts"].alias("parts")))

    replaced = F.aggregate(findings, start, step, lambda done: F.array_join(
        F.concat(done["parts"], F.array(text.substr(done["at"] + 1, F.length(text)))), ""))
    return F.when(F.size(findings) > 0, replaced).otherwise(text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts by kind and all places."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, work_dir(spark, "secrets") + "/ledger")
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    listed = F.array_join(F.transform("findings", lambda x: F.concat_ws(
        ":", kinds[x["place"]], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("findings", lambda x: x["place"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{r.kind}") for k, r in enumerate(RULES)],
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
