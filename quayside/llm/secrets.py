"""Secret scanning through a trigram index.

Every text that matches a rule must hold certain trigrams. They follow from
the rule's regular expression: of each alternative, all trigrams of its fixed
strings. Postings of these trigrams are intersected to candidates, and only
candidates are searched with the expression itself. Rules without mandatory
trigrams search every text.
"""

from __future__ import annotations

import re._constants as syntax
import re._parser as parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import materialize

GAP = "\0"
# Alternatives of an expression beyond which a part counts as a gap.
MOST_ALTERNATIVES = 64
# Matches of a text that are placed together.
BLOCK_MATCHES = 512


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Equal to runs of any length of which the short ones are dropped.
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def fixed_strings(pattern: str) -> set[str]:
    """The alternatives of an expression in lower case, each as its fixed strings between gaps."""

    def expand(part) -> set[str]:
        options = {""}
        for kind, value in part:
            if kind == syntax.LITERAL:
                found = {chr(value).lower()}
            elif kind == syntax.SUBPATTERN:
                found = expand(value[3])
            elif kind == syntax.BRANCH:
                found = set().union(*map(expand, value[1]))
            elif kind == syntax.MAX_REPEAT and value[:2] == (0, 1):
                found = {""} | expand(value[2])
            elif kind == syntax.MAX_REPEAT and value[0]:
                found = {one + GAP + one for one in expand(value[2])}
            else:
                found = {GAP}
            joined = {a + b for a, b in product(options, found)}
            options = joined if len(joined) <= MOST_ALTERNATIVES else {a + GAP for a in options}
        return options

    return expand(parser.parse(pattern))


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of trigrams, all of one of which every match holds; empty if a match may hold none."""
    alternatives = {
        frozenset(run[i : i + 3] for run in option.split(GAP) for i in range(len(run) - 2))
        for option in fixed_strings(pattern)
    }
    return set() if frozenset() in alternatives else alternatives


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram``, ``id`` of the given trigrams, in texts of ``id`` and ``text`` in any case."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return texts.select("id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``id`` and ``kinds``: the rules whose trigram query each text satisfies."""
    wanted = [
        (rule.kind, number, trigram, len(clause))
        for rule in rules
        for number, clause in enumerate(sorted(map(sorted, trigram_query(rule.pattern))))
        for trigram in clause
    ]
    spark = index.sparkSession
    clauses = spark.createDataFrame(wanted, "kind string, clause int, trigram string, needed int")
    return (
        index.join(F.broadcast(clauses), "trigram")  # as many rows as the rules have trigrams
        .groupBy("id", "kind", "clause", "needed").agg(F.count_distinct("trigram").alias("held"))
        .where("held = needed")
        .groupBy("id").agg(F.collect_set("kind").alias("kinds"))
    )


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """All leftmost, non-overlapping matches as structs of start, order, kind and end (code points)."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.transform(F.split(text, rule.pattern, -1), lambda between: F.length(between)).alias("before"),
    )
    spans_type = "array<struct<start:int,order:int,kind:string,end:int>>"
    empty = F.array().cast(spans_type)
    place = lambda done, m: F.struct(
        (done["at"] + m["before"] + F.length(m["match"])).alias("at"),
        F.when(
            F.length(m["value"]) >= rule.least,
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + m["before"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                (done["at"] + m["before"] + F.length(m["match"])).alias("end"),
            ))),
        ).otherwise(done["spans"]).alias("spans"),
    )
    # Every step copies the array it extends, so matches are placed in blocks, whose spans are joined once.
    # The array around all matches gives them a name, without which they would be searched again for each block.
    blocks = F.transform(
        F.array(found),
        lambda matches: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(BLOCK_MATCHES)),
            lambda first: F.slice(matches, first, BLOCK_MATCHES),
        ),
    )
    placed = F.aggregate(
        blocks[0],
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans_type}>").alias("blocks")),
        lambda done, matches: F.aggregate(
            F.filter(matches, lambda m: m["match"].isNotNull()),
            F.struct(done["at"].alias("at"), empty.alias("spans")),
            place,
            lambda block: F.struct(
                block["at"].alias("at"), F.concat(done["blocks"], F.array(block["spans"])).alias("blocks")
            ),
        ),
        lambda done: F.flatten(done["blocks"]),
    )
    return F.when(F.regexp_like(text, pattern), placed).otherwise(empty)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The spans of all secrets in every whole text.

    The result has one row per input row: the id and ``spans``, an array of
    ``start``, ``order`` (of the rule), ``kind`` and ``end`` by start, in code
    points with the end exclusive. A null or empty text has no spans. Rows
    that share an id share candidates and are searched each on their own.
    Other input columns are not read.
    """
    texts = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    trigrams = sorted({t for rule in indexed for clause in trigram_query(rule.pattern) for t in clause})
    chosen = materialize(candidates(trigram_index(texts, trigrams), indexed), "secret-candidates")
    chosen = chosen.withColumnRenamed("id", "candidate")
    kinds = F.coalesce("kinds", F.array().cast("array<string>"))
    parts = [
        F.when(F.array_contains(kinds, rule.kind), rule_spans(F.col("text"), rule, order))
        if rule in indexed else rule_spans(F.col("text"), rule, order)
        for order, rule in enumerate(rules)
    ]
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = F.array_sort(F.concat(*[F.coalesce(part, none) for part in parts]))
    return texts.join(chosen, F.col("id").eqNullSafe(F.col("candidate")), "left").select(
        F.col("id").alias(id_column), spans.alias("spans")
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
