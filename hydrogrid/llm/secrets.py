"""Secrets in texts: rules by regular expression, narrowed down by a trigram index.

From each rule's expression follows which trigrams a text must hold for it to match, as an AND of
ORs. An index lists, for the trigrams that the rules ask for, the texts that hold them; only texts
whose postings meet a rule's condition are searched with its expression. A rule that demands no
trigram is searched for in all texts. Index, postings and search are built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

try:
    from re import _constants as codes
    from re import _parser as parser
except ImportError:
    import sre_constants as codes
    import sre_parse as parser

#: Alternative strings that are told apart while reading an expression; beyond, a part demands nothing.
_MOST = 16
#: Matches whose positions are worked out together.
_BLOCK = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What follows the first line of a private key: all up to the matching last line or, without one, headers and lines of
#: base64. Line breaks may be escaped, as in JSON. Repeats are possessive, so that long texts are read once.
_BREAK = r"(?:\s|\\[nr])++"
_KEY = (r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END \1PRIVATE KEY-----"
        rf"|(?:{_BREAK}[A-Za-z-]++:\x20[^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
        rf"(?:{_BREAK}(?:(?:[A-Za-z0-9+/=]{{4}})++(?![^\s\\\"'])|[A-Za-z0-9+/]++$))?)?")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("hosting", "gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", "xox[abps]-[A-Za-z0-9-]+", 0, 20),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private", r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----" + _KEY),
)


def mandatory_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold for ``pattern`` to match: of every list, all trigrams of one set. Lower case."""
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            clauses.append(sorted(sets, key=sorted))

    def read(items, strings: set[str]) -> set[str]:
        """Extend ``strings``, which may stand right before, by ``items``; whatever ends them closes a clause."""
        for code, value in items:
            options: set[str] | None = None
            if code is codes.LITERAL:
                options = {chr(value).lower()}
            elif code is codes.IN and all(c is codes.LITERAL for c, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif code is codes.SUBPATTERN:
                options = exact(value[-1])
            elif code is codes.BRANCH:
                parts = [exact(branch) for branch in value[1]]
                options = None if None in parts else set().union(*parts)
            elif code is codes.MAX_REPEAT and value[:2] == (0, 1):
                once = exact(value[2])
                options = None if once is None else once | {""}
            if options is not None and len(strings) * len(options) <= _MOST:
                strings = {a + b for a, b in product(strings, options)}
                continue
            close(strings)
            strings = {""}
            if code is codes.SUBPATTERN:
                strings = read(value[-1], strings)
            elif code is codes.MAX_REPEAT and value[0] > 0:
                close(read(value[2], {""}))
        return strings

    def exact(items) -> set[str] | None:
        """All strings that ``items`` match, if they are few."""
        before, found = len(clauses), read(items, {"\0"})
        whole = len(clauses) == before and all(s.startswith("\0") for s in found)
        del clauses[before:]
        return {s[1:] for s in found} if whole else None

    close(read(parser.parse(pattern), {""}))
    return clauses


def trigram_index(texts: DataFrame, trigrams: Sequence[str], keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """Postings: a row of ``keys`` and ``trigram`` for every one of ``trigrams`` that a text holds in either case."""
    there = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams])
    # A column of its own, since a generator works out equal parts of its expression again and again.
    return texts.select(*keys, F.lower(text_col).alias("lower")) \
        .select(*keys, F.explode(F.array_compact(there)).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """Intersect postings: ``keys`` and ``kinds``, the kinds of those ``rules`` whose trigrams a text holds."""
    def holds(rule: Rule) -> Column:
        met = F.lit(True)
        for clause in mandatory_trigrams(rule.pattern):
            any_set = F.lit(False)
            for wanted in clause:
                every = F.array(*[F.lit(t) for t in sorted(wanted)])
                any_set = any_set | (F.size(F.array_except(every, "trigrams")) == 0)
            met = met & any_set
        return F.when(met, F.lit(rule.kind))

    # A text has at most as many postings as the rules have trigrams.
    return index.groupBy(*keys).agg(F.collect_set("trigram").alias("trigrams")) \
        .select(*keys, F.array_compact(F.array(*[holds(rule) for rule in rules])).alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of a rule's secrets, in code points, ends exclusive.

    Matches are leftmost and don't overlap. The parts between matches, and the matches, give the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
                          F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
                          F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("weight"))
    kind = "array<struct<start:int,order:int,kind:string,end:int>>"
    empty = F.expr("array()")

    def add(state: Column, one: Column) -> Column:
        begin = state["at"] + one["gap"]
        span = F.array(F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                                (begin + one["size"]).alias("end"))).cast(kind)
        return F.struct((begin + F.coalesce(one["size"], F.lit(0))).alias("at"),
                        F.when(one["weight"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(state["at"].alias("at"), empty.cast(kind).alias("spans")), add,
                           lambda done: F.struct(done["at"].alias("at"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks")))

    def place(found: Column) -> Column:
        """Adding to an array copies it, so spans are gathered in blocks: time stays in proportion to the matches."""
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / _BLOCK).cast("int")),
                             lambda k: F.slice(found, k * _BLOCK + 1, F.lit(_BLOCK)))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), empty.cast(f"array<{kind}>").alias("blocks")), add_block,
                           lambda state: F.flatten(state["blocks"]))

    # Inside a transform the matches have a name, and aren't searched for again for every block.
    return F.transform(F.array(pieces), place)[0]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every text.

    Returns one row per row of ``docs``: doc_id, and ``secrets``, an array of (start, order, kind,
    end) by start and then by the order of ``rules``; positions are code points from 0, ends
    exclusive. Kinds may overlap. A null text counts as empty. Other columns are ignored.
    """
    keys = ["doc_id", "key"]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"))
    indexed = [rule for rule in rules if mandatory_trigrams(rule.pattern)]
    trigrams = sorted({t for rule in indexed for clause in mandatory_trigrams(rule.pattern) for s in clause for t in s})
    if indexed:
        chosen = candidates(trigram_index(texts, trigrams, keys), indexed, keys) \
            .select(F.col("doc_id").alias("id"), F.col("key").alias("id_key"), "kinds")
        texts = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("id_key")), "left")
    found = []
    for order, rule in enumerate(rules):
        mine = spans(F.col("text"), rule, order)
        found.append(F.when(F.array_contains("kinds", rule.kind), mine).otherwise(
            F.expr("array()").cast("array<struct<start:int,order:int,kind:string,end:int>>")) if rule in indexed else mine)
    return texts.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
