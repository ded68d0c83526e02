"""Personal data in documents: exact patterns, and a model for what they miss.

Generators propose spans, often several over the same characters. Spans of the
four base kinds that pass their check are always kept. The other proposals are
judged by boosted trees on the form of the span and the characters around it.
The trees learn from the proposals whose kind has a strict check, and a span is
added when its score reaches the threshold at which its generator was right
often enough on proposals that the trees had not seen.

Everything runs in Spark expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .storage import numbered, written

BASE_KINDS = ("email", "ip", "card", "phone")
# Each pattern starts where a run of its characters starts (or where the last
# match ended) and never gives characters back, so long runs take linear time.
GENERATORS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "contact": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,64}+\x20?(?:@|[(\[]at[)\]])\x20?[a-z0-9-]{2,63}+\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z]{2,12}",
    "number": r"(?<![0-9A-Za-z])[0-9(][0-9\x20().-]{7,30}[0-9](?![0-9A-Za-z])",
    "secret": r"(?i)(?:token|secret|password|api[_-]?key)\x20?[=:]\x20?[\"']?[A-Za-z0-9+/_-]{8,200}+",
}
KIND_ORDER = {kind: n for n, kind in enumerate(GENERATORS)}
IP_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
FEATURES = ("chars", "digits", "letters", "blanks", "dots", "dashes", "at_sign", "plus", "capitals", "hinted",
            "after_letter", "before_letter", "quoted")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether up to 20 digits have a right check digit."""
    padded = F.lpad(digits, 20, "0")
    # Every second digit counts twice, with the digits of the product added up.
    doubled = F.translate(padded, "0123456789", "0246813579")
    values = [F.substring(doubled if p % 2 else padded, p, 1).cast("int") for p in range(1, 21)]
    return sum(values[1:], values[0]) % 10 == 0


def _passes(kind: Column, found: Column) -> Column:
    """The strict check of the kinds that have one."""
    digits = _digits(found)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & luhn_valid(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "secret", found.rlike("[0-9]") & (F.length(found) >= 28))
        .otherwise(False)
    )


def _pieces(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern, each with the text before it; a last piece has no match."""
    between = F.split(text, pattern, -1).alias("between")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    piece = F.transform(F.arrays_zip(between, found), lambda p: F.struct(
        F.length(p["between"]).alias("gap"), F.left(p["between"], F.lit(1)).alias("head"),
        F.right(p["between"], F.lit(24)).alias("tail"), p["found"].alias("found")))
    made = F.transform(piece, lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("piece")))
    return F.when(text.rlike(pattern), made).otherwise(F.array().cast(
        "array<struct<kind:string,piece:struct<gap:int,head:string,tail:string,found:string>>>"))


def may_hold_pii(text: Column) -> Column:
    """Cheap test that is true for every text that a generator matches."""
    return text.rlike("[0-9@]|(?i)[(\\[]at[)\\]]|(?:token|secret|password|api[_-]?key)\x20?[=:]")


def propose(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All proposed spans ``(id_col, version, kind, start, end, found, before, after, valid)``.

    Positions count characters from 0, ``end`` is exclusive. ``version`` tells
    apart rows that share an id but not the text.
    """
    text = F.col(text_col)
    pieces = docs.filter(may_hold_pii(text)).select(
        F.col(id_col), F.xxhash64(text).alias("version"),
        F.posexplode(F.concat(*(_pieces(text, k, p) for k, p in GENERATORS.items()))).alias("place", "item"),
    ).select(id_col, "version", "place", "item.kind", "item.piece.*").distinct()
    run = W.partitionBy(id_col, "version", "kind").orderBy("place")
    size = F.coalesce(F.length("found"), F.lit(0))
    placed = pieces.withColumn("end", F.sum(F.col("gap") + size).over(run)).withColumn("after", F.lead("head").over(run))
    return placed.filter(F.col("found").isNotNull()).select(
        id_col, "version", "kind", (F.col("end") - size).alias("start"), "end", "found",
        F.col("tail").alias("before"), "after", _passes(F.col("kind"), F.col("found")).alias("valid"))


def _with_features(spans: DataFrame) -> DataFrame:
    found, before, after = F.col("found"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    count = lambda chars: F.length(found) - F.length(F.regexp_replace(found, chars, ""))
    values = {
        "chars": F.length(found), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "blanks": count("\x20"),
        "dots": count("[.]"), "dashes": count("[-]"), "at_sign": count("@"), "plus": before.endswith("+") | found.startswith("+"),
        "capitals": count("[A-Z]"), "hinted": before.rlike(r"(?i)(?:tel|phone|call|fax|mail|card|account|address|contact|key)\W*$"),
        "after_letter": after.rlike("^[A-Za-z0-9]"), "before_letter": before.rlike("[A-Za-z0-9]$"), "quoted": before.rlike("[\"']$"),
    }
    frame = spans.withColumns({f: values[f].cast("double") for f in FEATURES}).withColumn("order", F.lit(0.0))
    for kind, n in KIND_ORDER.items():
        frame = frame.withColumn("order", F.when(F.col("kind") == kind, float(n)).otherwise(F.col("order")))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(frame)


def labelled(spans: DataFrame) -> DataFrame:
    """``spans`` with ``label``: 1.0 for examples of personal data, else 0.0.

    A proposal is one when it covers nearly the same characters (four fifths) as
    a span that passes a strict check. Such spans are alike in length and start,
    so they meet in cells as wide as they are long (to a power of two), each of
    which holds few spans however long the document is.
    """
    own = spans.columns[:2]
    level = F.expr("length(bin(end - start)) - 1")
    known = spans.filter("valid").select(*own, F.struct("start", "end").alias("span"), level.alias("level")).select(
        *own, "span", F.explode(F.array(*(F.col("level") + step for step in (-1, 0, 1)))).alias("level")).filter("level >= 0")
    known = known.withColumn("half", F.expr("shiftleft(1L, level) div 2")).select(*own, "span", "level", F.explode(F.array_distinct(F.array(
        F.expr("shiftright(span.start - half, level)"), F.expr("shiftright(span.start + half, level)")))).alias("cell"))
    cells = known.groupBy(*own, "level", "cell").agg(F.collect_set("span").alias("known"))
    placed = spans.withColumn("level", level).withColumn("cell", F.expr("shiftright(CAST(start AS BIGINT), level)"))
    alike = F.exists("known", lambda k: F.least(k["end"], F.col("end")) - F.greatest(k["start"], F.col("start"))
                     >= 0.8 * F.greatest(k["end"] - k["start"], F.col("end") - F.col("start")))
    return placed.join(cells, [*own, "level", "cell"], "left").select(
        *spans.columns, (F.col("valid") | F.coalesce(alike, F.lit(False))).cast("double").alias("label"))


def judged(spans: DataFrame, sample_size: int = 20_000, precision: float = 0.9, trees: int = 10) -> DataFrame | None:
    """All ``spans`` with their ``score`` and ``needed``, the lowest score that counts for their kind.

    The trees learn from three quarters of about ``sample_size`` proposals, and
    of up to a twentieth as many of each kind that is rare. All other proposals
    decide what a kind needs; one that has no others is judged by those learned
    from. ``needed`` is null for kinds that are never right often enough. Returns
    None when the sample holds only one kind of example.
    """
    counts = {r["kind"]: r["count"] for r in spans.groupBy("kind").count().collect()}
    wanted = F.lit(0.0)
    for kind, n in counts.items():
        wanted = F.when(F.col("kind") == kind, max(sample_size / sum(counts.values()), sample_size / 20 / n)).otherwise(wanted)
    share = F.pmod(F.xxhash64("found", "before"), F.lit(1_000_003)) / 1_000_003
    examples = labelled(spans).withColumn("learned", (share < wanted) & (F.pmod(F.xxhash64("before", "found"), F.lit(4)) != 0))
    rows = written(examples.filter("learned"), "span-sample")
    if rows.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(_with_features(rows))
    scored = written(fitted.transform(_with_features(examples)).select(
        *spans.columns[:2], "kind", "start", "end", "valid", "label", "learned", vector_to_array("probability")[1].alias("score")), "span-scores")
    bins = scored.groupBy("kind", "learned", F.floor(F.col("score") * 20).alias("bin")).agg(
        F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    needed = F.lit(None).cast("double")
    for kind in counts:
        of_kind = [b for b in bins if b.kind == kind]
        right = seen = 0.0
        threshold = None
        for row in sorted([b for b in of_kind if not b.learned] or of_kind, key=lambda b: -b.bin):
            right, seen = right + row.right, seen + row.n
            if right >= precision * seen and row.bin >= 10:
                threshold = row.bin / 20
        needed = F.when(F.col("kind") == kind, F.lit(threshold)).otherwise(needed)
    return scored.withColumn("needed", needed)


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_size: int = 20_000) -> DataFrame:
    """``(id_col, spans)`` with one row per id; ``spans`` is sorted by kind and start.

    A span is ``(rank, start, end, kind, base)``: characters from 0, ``end``
    exclusive, ``base`` true for the four checked kinds. A span that the model
    adds never overlaps a base span. Null and empty texts have no spans. Rows that
    repeat an id give one row with the spans of all of them.
    """
    spans = written(propose(docs, id_col, text_col), "spans")
    base = spans.filter(F.col("valid") & F.col("kind").isin(*BASE_KINDS))
    shape = "array<struct<rank:int,start:long,end:long,kind:string,base:boolean>>"
    rank = F.lit(None).cast("int")
    for kind, n in KIND_ORDER.items():
        rank = F.when(F.col("kind") == kind, F.lit(n)).otherwise(rank)
    span = F.struct(rank.alias("rank"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "kind", "base")
    found = base.withColumn("base", F.lit(True)).select(id_col, span.alias("span"))
    scored = judged(spans, sample_size)
    if scored:
        taken = base.groupBy(id_col, "version").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
        rest = scored.filter(~(F.col("valid") & F.col("kind").isin(*BASE_KINDS)) & (F.col("score") >= F.col("needed")))
        added = rest.join(taken, [id_col, "version"], "left").filter(
            ~F.coalesce(F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start"))), F.lit(False)))
        found = found.unionByName(added.withColumn("base", F.lit(False)).select(id_col, span.alias("span")))
    every = docs.select(id_col, F.lit(None).cast(found.schema["span"].dataType).alias("span"))
    return every.unionByName(found).groupBy(id_col).agg(F.sort_array(F.collect_set("span")).cast(shape).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets.

    Only rows that may have spans are joined; the others pass as they are. Each
    row is redacted by its own spans, whether or not it has an id.
    Overlapping spans become one mark, that of the first. Rows keep their columns.
    """
    holds = F.coalesce(may_hold_pii(F.col(text_col)), F.lit(False))
    rows = numbered(docs.filter(holds))
    spans = written(find_spans(rows, "_row", text_col).filter(F.size("spans") > 0), "redactions")
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    # Text before each span that no earlier span reaches, then the mark.
    state = "struct(CAST(0 AS BIGINT) AS upto, CAST(array() AS ARRAY<STRING>) AS parts)"
    rewritten = F.expr(f"""aggregate(marks, {state}, (a, s) -> struct(
        greatest(a.upto, s.end) AS upto,
        if(s.start >= a.upto, concat(a.parts, array(substring(`{text_col}`, CAST(a.upto + 1 AS INT), CAST(s.start - a.upto AS INT)),
           concat('<', upper(s.kind), '>'))), a.parts) AS parts),
        a -> concat(array_join(a.parts, ''), substring(`{text_col}`, CAST(a.upto + 1 AS INT))))""")
    changed = rows.join(spans.select("_row", in_order.alias("marks")), "_row", "left").withColumn(
        text_col, F.when(F.col("marks").isNull(), F.col(text_col)).otherwise(rewritten))
    return docs.filter(~holds).unionByName(changed.select(*docs.columns))
