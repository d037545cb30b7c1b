"""Finding credentials in texts with regular expressions and a trigram index.

From each rule's expression follows a Boolean query over trigrams that every
match must hold. An index lists, for the trigrams of all rules, the documents
that hold them. Intersecting these lists leaves the candidates of each rule,
and only their texts are searched with its expression. Rules without a
mandatory trigram search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.shared import broadcast_if_small, text_mark
from carelens.session import materialize

#: Strings that a part of an expression may stand for before it is taken as anything.
MAX_STRINGS = 16


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (leftmost, non-overlapping) whose group ``group`` has ``min_chars`` characters at least."""

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: Keys assigned in text, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Private key blocks, and tokens that services issue with a prefix of their own.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Conditions that hold for the lower-cased text of every match.

    All conditions must hold; a condition holds if all trigrams of one of its
    sets are there. The list is empty if no trigram is mandatory.
    """
    conditions: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            conditions.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})

    def expand(items) -> set[str] | None:
        """The strings that ``items`` stand for, or none if they are too many to list."""
        strings = {""}
        for kind, value in items:
            more = one(kind, value)
            strings = {a + b for a in strings for b in more} if more is not None else set()
            if not 0 < len(strings) <= MAX_STRINGS:
                return None
        return strings

    def one(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN:
            singles = {chr(x).lower() for k, x in value if k is op.LITERAL}
            return singles if all(k is op.LITERAL for k, _ in value) else None
        if kind is op.SUBPATTERN:
            return expand(value[-1])
        if kind is op.BRANCH:
            each = [expand(branch) for branch in value[1]]
            return None if None in each else set().union(*each)
        if kind is op.MAX_REPEAT and value[1] == 1:
            inner = expand(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    strings = {""}
    for kind, value in parser.parse(pattern):
        more = one(kind, value)
        joined = {a + b for a in strings for b in more} if more is not None else set()
        if 0 < len(joined) <= MAX_STRINGS:
            strings = joined
        else:
            close(strings)
            strings = more or {""}
    close(strings)
    return conditions


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The index: trigram, doc_id and mark for each of ``trigrams`` that a document's lower-cased text holds."""
    wanted = F.array(*map(F.lit, trigrams))
    lowered = F.array(F.lower(F.coalesce(F.col(text_col), F.lit(""))))  # lowered once, not once for each trigram
    found = F.flatten(F.transform(lowered, lambda text: F.filter(wanted, lambda trigram: F.contains(text, trigram))))
    return docs.select(F.explode(found).alias("trigram"), F.col(id_col).alias("doc_id"), text_mark(text_col).alias("mark"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    """doc_id, mark and the names of the indexed rules that may match the document."""
    rows = [(rule.name, i, n, trigram, len(grams), len(query)) for rule in rules for query in [trigram_query(rule.pattern)]
            for i, condition in enumerate(query) for n, grams in enumerate(sorted(map(sorted, condition))) for trigram in grams]
    queries = docs.sparkSession.createDataFrame(rows, "rule string, condition int, choice int, trigram string, n_trigrams int, n_conditions int")
    postings = trigram_postings(docs, sorted({row[3] for row in rows}), id_col, text_col).distinct()
    return (postings.join(F.broadcast(queries), "trigram")
            .groupBy("doc_id", "mark", "rule", "n_conditions", "condition", "choice", "n_trigrams").count().filter("count = n_trigrams")
            .groupBy("doc_id", "mark", "rule", "n_conditions").agg(F.count_distinct("condition").alias("held")).filter("held = n_conditions")
            .groupBy("doc_id", "mark").agg(F.collect_set("rule").alias("rules")))


def _pieces(text: Column, rule: Rule, number: int) -> Column:
    """For each match of a rule, in order: number and place, the characters before it since the last one, its own, and whether it counts."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    return F.transform(F.filter(parts, lambda part: part["match"].isNotNull()), lambda part, place: F.struct(
        F.lit(number).alias("number"), place.alias("place"), F.length(part["before"]).alias("before"), F.length(part["match"]).alias("size"),
        (F.length(part["value"]) >= rule.min_chars).alias("counts")))


def _spans(pieces: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """found_id, found_mark and all spans of each text that has any, from its pieces.

    A running sum gives the places, so that a text with very many matches takes
    as long as they are many. Rows that repeat a text have the same pieces.
    """
    once = pieces.groupBy("doc_id", "mark", "number", "place").agg(F.min("before").alias("before"), F.min("size").alias("size"), F.max("counts").alias("counts"))
    so_far = Window.partitionBy("doc_id", "mark", "number").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("before") + F.col("size")).over(so_far).cast("int")
    names = F.array(*(F.lit(rule.name) for rule in rules))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "number", "end", F.get(names, F.col("number")).alias("name"))
    return once.withColumn("end", end).filter("counts").groupBy(F.col("doc_id").alias("found_id"), F.col("mark").alias("found_mark")).agg(
        F.array_sort(F.collect_list(span)).alias("spans"))


def _joined(texts: DataFrame, found: DataFrame, weight: Column | None = None) -> DataFrame:
    return texts.join(broadcast_if_small(found, weight=weight), F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("mark") == F.col("found_mark")), "left")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """One row per document: ``id_col`` and spans, an array of (start, number, end, name) in order.

    number is the rule's place in ``rules``. A null text counts as empty. Rows
    that repeat an id are searched each on its own. An empty table has an empty
    result.
    """
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = materialize(candidates(docs, indexed, id_col, text_col)).select(
        F.col("doc_id").alias("found_id"), F.col("mark").alias("found_mark"), "rules")
    ids = docs.select(F.col(id_col).alias("doc_id"), text_mark(text_col).alias("mark"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    each = []
    for number, rule in enumerate(rules):
        may = F.array_contains("rules", rule.name) if rule in indexed else F.regexp_like("text", F.lit(rule.pattern))
        each.append(F.when(may, _pieces(F.col("text"), rule, number)).otherwise(F.array()))
    spans = materialize(_spans(_joined(ids, found).select("doc_id", "mark", F.inline(F.concat(*each))), rules))
    return _joined(ids.select("doc_id", "mark"), spans, F.size("spans")).select(F.col("doc_id").alias(id_col), F.coalesce("spans", F.array()).alias("spans"))
