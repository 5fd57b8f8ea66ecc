"""Search for credentials in texts, with weak findings linked to their other half.

Three patterns stand on their own: a value assigned to a name like ``password``,
an access key id, and a long hexadecimal string.  Others are too common to report
alone: user names, random-looking strings and addresses of services.  They are
reported where complementary parts lie close together, as an identifier or an
endpoint and a secret do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualivault.llm.frames import keep

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: Name, pattern, least length of the match or of the group given, and that group.
STRONG = [
    ("assign", r"((?i:password|passwd|secret|token|api_?key))" + _ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 8, 2),
    ("access", "AKIA[A-Z0-9]+", 16, 0),
    ("hex", "[0-9a-f]+", 32, 0),
]
WEAK = [
    ("user", r"\b((?i:user(?:name)?|login|client_?id|account))" + _ASSIGNED + "([A-Za-z0-9@_.-]+)", 3, 2),
    ("random", "[A-Za-z0-9+/_-]{20,}", 20, 0),
    ("endpoint", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+", 8, 0),
]
#: What a finding may do for others: name the account, prove it, or say where it is valid.
ROLE = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "user": "identifier", "endpoint": "endpoint"}
SCOPE = 400
SPAN = "array<struct<kind: string, rank: int, start: int, end: int>>"


def _placed(text: Column, matches: Column, rank: int, kind: str, pattern: str, least: int, group: int) -> Column:
    """The matches with their places, without those that are too short.

    Splitting the text at the same pattern gives what lies between matches, so
    adding up lengths places them all.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), start.alias("start"), end.alias("end"))
        found = F.when(F.length(value(pair["match"])) >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    empty = F.array().cast(SPAN)
    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda done: done["found"])
    return F.when(F.size(matches) > 0, placed).otherwise(empty)


def _random_looking(text: Column, spans: Column) -> Column:
    """Of the long strings, those that mix capitals, small letters and digits."""
    def mixed(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")

    return F.filter(spans, mixed)


def _linked(weak: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """Weak findings that have a complementary part within ``scope`` characters in the same text.

    An interval join: each side is filed under all cells of the text that it touches,
    a part also under one more on either side, so that only neighbours are compared.
    A finding comes back once for each of its cells that has such a part.
    """
    def cells(margin: int) -> Column:
        return F.explode(F.sequence(F.floor(F.col("start") / scope) - margin, F.floor(F.col("end") / scope) + margin)).alias("cell")

    left = weak.select("*", cells(0))
    right = parts.select(F.col("k1"), F.col("k2"), F.col("role").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"), cells(1))
    near = (F.col("from") - F.col("end") <= scope) & (F.col("start") - F.col("to") <= scope)
    complementary = (F.col("role") != F.col("other")) & ((F.col("role") == "secret") | (F.col("other") == "secret"))
    joined = left.alias("l").join(right.alias("r"), (F.col("l.k1") == F.col("r.k1")) & (F.col("l.k2") == F.col("r.k2")) & (F.col("l.cell") == F.col("r.cell")) & near & complementary, "left_semi")
    return joined.drop("cell", "role")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every document, and as ``carried`` a struct of the columns named so.

    Both lists hold ``kind``, ``rank``, ``start`` and ``end`` (in characters, end
    exclusive) in order of place.  ``base`` has what is reported on its own:
    ``assign``, ``access`` and ``hex``.  ``spans`` also has ``user``, ``random`` and
    ``endpoint`` where a complementary part is within ``scope`` characters.

    Null and empty texts have no findings.  Repeated rows have equal findings;
    null ids stay null.  Other columns are ignored, and those carried may be of any
    type.  Texts are searched once; findings are stored with what is carried.
    """
    kinds = [*STRONG, *WEAK]
    others = [F.struct(*carried).alias("carried")] if carried else []
    kept = ["doc_id", *["carried"] * bool(carried)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *others)
    text = F.coalesce("text", F.lit(""))
    found = rows.select(F.xxhash64("doc_id", "text").alias("k1"), F.hash("text").alias("k2"), *kept, "text", *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(kind) for kind, p, _, _ in kinds))
    found = found.select("k1", "k2", *kept, "text", *(_placed(text, F.col(k[0]), rank, *k).alias(k[0]) for rank, k in enumerate(kinds)))
    found = found.withColumn("random", _random_looking(text, F.col("random")))
    found = keep(found.select("k1", "k2", *kept, _ordered(F.concat(*(k[0] for k in STRONG))).alias("base"), F.concat(*(k[0] for k in WEAK)).alias("weak")))
    parts = keep(found.where(F.size("weak") > 0).select("k1", "k2", F.explode(F.concat("base", "weak")).alias("span")).select("k1", "k2", "span.*").distinct()
                 .withColumn("role", F.create_map(*(F.lit(x) for pair in ROLE.items() for x in pair))[F.col("kind")]))
    linked = (_linked(parts.where(F.col("rank") >= len(STRONG)), parts, scope)
              .groupBy("k1", "k2").agg(F.collect_set(F.struct("kind", "rank", "start", "end")).alias("linked")))
    return (found.drop("weak").join(keep(linked), ["k1", "k2"], "left")
            .select(*kept, "base", _ordered(F.concat("base", F.coalesce("linked", F.array().cast(SPAN)))).alias("spans")))


def _ordered(spans: Column) -> Column:
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.transform(by_place, lambda s: F.struct(s["kind"].alias("kind"), s["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end")))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by the mask."""
    def put(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        new = F.when(apart, F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), new.alias("text"))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), put,
                        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
