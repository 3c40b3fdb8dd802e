"""Secrets in documents, found through a trigram index over the rules' regular expressions."""

from __future__ import annotations

import re
from itertools import product
from re import _constants as codes
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.spans import without_spans
from taxilake.llm.storage import Workspace
from taxilake.sources.tables import read


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group whose length must reach ``least`` if given."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE + MORE


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match holds in full; an empty one admits any text."""
    def walk(tree) -> list[frozenset[str]]:
        parts, run = [], ""
        for code, value in [*tree, (None, None)]:
            if code is codes.LITERAL and value < 128:
                run += chr(value).lower()
                continue
            parts.append([frozenset(run[k:k + 3] for k in range(len(run) - 2))])
            run = ""
            if code is codes.SUBPATTERN:
                parts.append(walk(value[3]))
            elif code is codes.BRANCH:
                parts.append([clause for branch in value[1] for clause in walk(branch)])
            elif code in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[0] > 0:
                parts.append(walk(value[2]))
        return list(dict.fromkeys(frozenset().union(*choice) for choice in product(*parts)))
    return walk(parser.parse(pattern))


def found_spans(text: Column, rule: Rule, number: int) -> Column:
    """Where a rule matches: an array of (start, number, end, kind) in code points.

    The pieces between matches and the matches themselves add up to the places.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    kind = "array<struct<start:int,number:int,end:int,kind:string>>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(done, part):
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        holds = F.coalesce(F.length(part["value"]) >= max(1, rule.least), F.lit(False))
        return F.struct(end.alias("at"), F.when(holds, F.concat(done["spans"], F.array(span).cast(kind))).otherwise(done["spans"]).alias("spans"))
    return F.aggregate(parts, state, step, lambda done: done["spans"])


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the column ``secrets``: the spans that the rules find in ``text``, by start, then by rule.

    Each rule's regular expression gives a Boolean query of trigrams. The index
    maps a trigram to the texts that hold it; only trigrams of some query are
    kept. Texts that satisfy a rule's query are then searched with the rule
    itself, and those of a rule without mandatory trigrams all are. Texts are known
    by their hash, so equal ones share their postings, and a collision only
    means one more search.

    Spans count code points, end exclusive, and do not overlap within a rule. A
    null text has none. All rows and columns stay; a column that is called
    ``secrets`` already is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    clauses = [(gram, number, len(clause), kind) for kind, query in queries.items() if frozenset() not in query
               for number, clause in enumerate(query) for gram in clause]
    names = [c for c in docs.columns if c.lower() != "secrets"]
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*names).alias("row"), text.alias("text"), F.xxhash64("text").alias("key"))
    indexed = {kind for *_, kind in clauses}
    if clauses:
        grams = "|".join(sorted({re.escape(gram) for gram, *_ in clauses}))
        found = F.regexp_extract_all("text", F.lit(f"(?i)(?=({grams}))"), F.lit(1))
        postings = keyed.select("key", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("gram")).distinct()
        wanted = docs.sparkSession.createDataFrame(clauses, "gram string, clause int, size int, kind string")
        matches = postings.join(F.broadcast(wanted), "gram").groupBy("key", "kind", "clause", "size").count().where("count = size")
        matches = matches.groupBy("key").agg(F.collect_set("kind").alias("kinds"))
        # Written first, the candidates have a known size: few enough are broadcast, which spares a shuffle of all texts.
        keyed = keyed.join(Workspace(docs.sparkSession, "secrets").save(matches, "candidates"), "key", "left")
    spans = []
    for number, rule in enumerate(rules):
        own = found_spans(F.col("text"), rule, number)
        if rule.kind in indexed:
            own = F.when(F.array_contains("kinds", rule.kind), own)
        spans.append(F.coalesce(own, F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")))
    return keyed.select("row.*", F.array_sort(F.concat(*spans)).alias("secrets"))


def masked(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; see :func:`secret_spans`."""
    found = secret_spans(docs, rules)
    text = F.when(F.size("secrets") > 0, without_spans(F.col("text"), F.col("secrets"), mask)).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("secrets")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each of ``documents``, counted by kind."""
    found = secret_spans(read(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["number"] < len(BASE))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(rule):
        return F.size(F.filter("secrets", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    return found.select("doc_id", *map(number, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
