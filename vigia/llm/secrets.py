"""Find credentials in documents through a trigram inverted index.

A Boolean trigram query is derived from each rule's regular expression: the
trigrams that every match must contain.  The index lists, for each of these
trigrams, the texts that contain it; intersecting its postings leaves the few
candidates on which the expression itself runs.  A rule without mandatory
trigrams (a bare run of hexadecimal digits) is run on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.text import pack, table, unpack

# The standard library's own regular expression parser.
_parse = re._parser.parse


@dataclass(frozen=True)
class Rule:
    """A match counts if ``group`` of it has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    base: bool = False


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12, base=True),
    Rule("access", r"AKIA[A-Z0-9]{14,}", base=True),
    Rule("hex", r"[0-9a-f]{16,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

_MOST_STRINGS = 64
# Trigrams found in a text are bits of whole numbers, so many in each.
_BITS = 63
# Spans are listed in pieces of this many, since adding one copies its piece.
_PIECE = 256
_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _all(queries):
    parts = tuple(dict.fromkeys(q for q in queries if q is not None))
    return None if not parts else parts[0] if len(parts) == 1 else ("and", parts)


def _any(queries):
    parts = tuple(dict.fromkeys(queries))
    return None if None in parts or not parts else parts[0] if len(parts) == 1 else ("or", parts)


def _of_strings(strings):
    """One of ``strings`` occurs: the query for their trigrams."""
    return _any(_all(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings))


def _of_node(op, arg):
    """The strings a node can match (None: too many to list) and its query."""
    name = str(op)
    if name == "LITERAL":
        return {chr(arg).lower()}, None
    if name == "IN" and len(arg) <= 8 and all(str(kind) == "LITERAL" for kind, _ in arg):
        return {chr(c).lower() for _, c in arg}, None
    if name == "SUBPATTERN":
        return _of_sequence(arg[-1])
    if name == "BRANCH":
        found = [_of_sequence(branch) for branch in arg[1]]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), None
        return None, _any(_all([query, strings and _of_strings(strings)]) for strings, query in found)
    if name == "MAX_REPEAT":
        least, most, inner = arg
        strings, query = _of_sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, None
        return None, _all([query, strings and _of_strings(strings)]) if least else None
    return None, None


def _of_sequence(nodes):
    strings, queries, complete = {""}, [], True
    for op, arg in nodes:
        more, query = _of_node(op, arg)
        queries.append(query)
        if more is not None and len(strings) * len(more) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
        else:
            queries.append(_of_strings(strings))
            strings, complete = more or {""}, False
    if complete:
        return strings, _all(queries)
    return None, _all([*queries, _of_strings(strings)])


def trigram_query(pattern: str):
    """The trigrams (lower case) that every match of ``pattern`` contains, as a
    nested ``("and" | "or", parts)``; None if no trigram is mandatory."""
    strings, query = _of_sequence(_parse(pattern))
    return _all([query, strings and _of_strings(strings)])


def _grams(query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_grams, query[1]))


def _holds(query, bits: dict[str, int], present: Column) -> Column:
    """Evaluate a query on the set of trigrams found for one text."""
    if isinstance(query, str):
        word, bit = divmod(bits[query], _BITS)
        return F.coalesce(F.get(present, F.lit(word)).bitwiseAND(F.lit(1 << bit)) != 0, F.lit(False))
    parts = [_holds(part, bits, present) for part in query[1]]
    return reduce((lambda a, b: a & b) if query[0] == "and" else (lambda a, b: a | b), parts)


def postings(texts: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index: one row (``gram``, ``content``) for each of
    ``grams`` and each text hash whose text contains it in any case."""
    folded = texts.select("content", F.lower("text").alias("folded"))
    found = F.filter(F.array(*map(F.lit, range(len(grams)))),
                     lambda i: F.contains("folded", F.element_at(F.array(*map(F.lit, grams)), i + 1)))
    return folded.select("content", F.explode(found).alias("gram"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches as (start, order, end, kind), in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

    def split(pairs):
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _PIECE)),
                           lambda i: F.slice(pairs, (i * _PIECE + 1).cast("int"), _PIECE))

    # A transform of one element evaluates it once, however often it is used.
    pieces = F.flatten(F.transform(F.array(pairs), split))

    def step(state, match):
        start = state["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        keep = F.length(match["part"]) >= max(rule.least, 1)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    def piece(state, matches):
        own = F.aggregate(matches, F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("found")), step)
        return F.transform(F.array(own), lambda o: F.struct(
            o["at"].alias("at"), F.array_append(state["found"], o["found"]).alias("found")))[0]

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    return F.flatten(F.aggregate(pieces, begin, piece, lambda state: state["found"]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (start, order, end, kind), to ``docs``
    (a column of that name is replaced).  A null text has none.  Rows with equal text share one index entry, so
    repeated rows and missing ids need no care.
    """
    rows = pack(docs, "text")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted(set().union(*map(_grams, queries.values())))
    bits = {gram: i for i, gram in enumerate(grams)}
    body = F.coalesce(rows["text"], F.lit(""))
    content = F.xxhash64(body)
    words = [F.bit_or(F.when(F.floor(F.col("gram") / _BITS) == word, F.expr(f"shiftleft(1L, gram % {_BITS})")).otherwise(F.lit(0).cast("long")))
             for word in range(-(-len(grams) // _BITS))]
    found = (postings(rows.select(content.alias("content"), "text"), grams)
             .groupBy("content").agg(*(word.alias(f"w{i}") for i, word in enumerate(words)))
             .select("content", F.array(*(f"w{i}" for i in range(len(words)))).alias("_present")))
    indexed = [rule for rule in rules if queries[rule.kind] is not None]
    wanted = [F.when(_holds(queries[rule.kind], bits, F.col("_present")), F.lit(rule.kind))
              for rule in indexed]
    candidates = (found.select(F.col("content").alias("_content"),
                               F.array_compact(F.array(*wanted)).alias("_rules"))
                  .where(F.size("_rules") > 0))
    joined = rows.withColumn("_own", content).join(candidates, F.col("_own") == F.col("_content"), "left")
    spans = []
    for order, rule in enumerate(rules):
        run = (F.array_contains("_rules", rule.kind) if rule in indexed
               else body.rlike(rule.pattern))
        spans.append(F.when(run, _spans(body, rule, order)).otherwise(F.array().cast(_SPANS)))
    return unpack(joined.withColumn("secrets", F.array_sort(F.concat(*spans))), docs, "secrets")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans as
    ``kind:start:end``, and a digest of the spans of the base kinds."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = [rule.kind for rule in RULES if rule.base]
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == F.lit(kind)), False))
              .cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(_written(F.filter("secrets", lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
