"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Strict patterns with their checks (octets, Luhn digit, digit counts) find the
certain spans.  Looser generators propose further, overlapping candidates.  Those that
a check refutes, such as numbers with too few digits, are never added; the others only lack a deciding mark:
the plus sign, the at sign or the usual separators.  Gradient-boosted trees
score these by format and context.  They learn from the certain spans, with that mark hidden, and
from the refuted candidates; what the checks cannot tell counts neither for nor against.
Candidates are added down to the lowest score at which ``precision`` of the known examples
in texts held out from the training are right.  All work on texts is done by SQL functions.

Every feature has few values, so the trees are applied once to each combination
that occurs, and a text only looks up the accepted combinations.  Missing and empty texts
hold nothing.  Repeated rows are treated alike.  Positions count characters, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers, and starts only where a run of characters or the last match ends, keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without these cannot hold a match.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{12}", "phone": r"\+[0-9]"}
OCTETS = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"

#: Loose candidates: numbers of any layout, and addresses that spell out the at sign.
NUMBER = r"(?:(?<![0-9])|\G)(?=[+(]?[0-9][0-9().\x20/-]{6})[+(]?[0-9](?:[().\x20/-]*+[0-9])++"
#: Characters of the shortest loose number.
SHORTEST = 7
SPELLED = r"[A-Za-z0-9][A-Za-z0-9._-]{0,63}+\x20?[(\[]\x20?at\x20?[)\]]\x20?[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+"
CUES = r"(?i)(?:phone|tel|call|fax|mobile|contact|card|visa|account|mail|write|host|server|address)[^a-z]*\z"
#: What the checks decide by, a plus or at sign and the number of digits, is no feature.
FEATURES = {"lead": 2, "layout": 4, "cue": 2, "inside": 2, "groups": 8}
COUNTRY = r"\A\+[0-9]{1,3}[\x20./-]*"

SPAN = "struct<start:int,end:int,hit:string,before:string>"


def _matches(text: Column, pattern: str, needed: str) -> Column:
    """All matches with their positions: the pieces between them tell where each starts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state.at + F.char_length(pair.piece)
        end = begin + F.char_length(pair.hit)
        span = F.struct(begin.alias("start"), end.alias("end"), pair.hit.alias("hit"), F.right(pair.piece, F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state.found, F.array(span)).alias("found"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(hits, F.slice(F.split(text, pattern), 1, F.greatest(F.size(hits), F.lit(0))),
                       lambda hit, piece: F.struct(hit.alias("hit"), piece.alias("piece")))
    return F.when(text.rlike(needed), F.aggregate(pairs, start, step, lambda s: s.found)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _check(kind: str) -> Callable[[Column], Column]:
    """The strict check of a kind's matches."""
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s.hit.rlike(OCTETS),
        "card": lambda s: F.length(_digits(s.hit)).between(14, 19) & F.call_function("luhn_check", _digits(s.hit)),
        "phone": lambda s: F.length(_digits(s.hit)).between(10, 15),
    }[kind]


def _as_kind(number: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s.start.alias("start"), F.lit(number).alias("kind"), s.end.alias("end"))


def _coded(hit: Column, before: Column) -> Column:
    """All features of a candidate in one number."""
    layout = F.when(hit.contains("("), 3).when(hit.contains("."), 2).when(hit.rlike(r"[\x20/-]"), 1).otherwise(0)
    values = {
        "lead": hit.startswith("(").cast("int"),
        "layout": layout,
        "cue": before.rlike(CUES).cast("int"),
        "inside": before.rlike(r"[\p{L}_]\z").cast("int"),
        "groups": F.least(F.regexp_count(hit, F.lit("[0-9]+")), F.lit(7)),
    }
    code = F.lit(0)
    for name, size in FEATURES.items():
        code = code * size + values[name]
    return code


def _loose_kind(s: Column) -> Column:
    return (F.when(s.hit.rlike("[A-Za-z]"), 0).when(s.hit.rlike(r"\A[0-9]+(?:\.[0-9]+){3}\z"), 1)
            .when(F.length(_digits(s.hit)) >= 14, 2).otherwise(3))


def _possible(s: Column) -> Column:
    """Whether a loose candidate passes its kind's check but for the mark; a spelled-out host must end in letters."""
    kind = _loose_kind(s)
    return (F.when(kind == 0, s.hit.rlike(r"\.[A-Za-z][A-Za-z0-9-]+\z")).when(kind == 1, _check("ip")(s))
            .when(kind == 2, _check("card")(s)).otherwise(_check("phone")(s)))


def _disguised(kind: str) -> Callable[[Column], Column]:
    """A certain span as it would look without its mark; phone numbers also without the country's code."""
    shapes = {
        "email": lambda s: [F.regexp_replace(s.hit, "@", " (at) ")],
        "phone": lambda s: [F.ltrim(s.hit, F.lit("+")), F.regexp_replace(s.hit, COUNTRY, "")],
    }.get(kind, lambda s: [s.hit])
    number = KINDS.index(kind)
    return lambda s: F.array(*[F.struct(F.lit(number).alias("kind"), _coded(hit, s.before).alias("code")) for hit in shapes(s)])


def extract(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all input columns), ``text``, certain spans ``sure`` and ``candidates`` with their feature codes, and the codes of certain spans without their mark, ``known``."""
    given = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = given.select("row", "text", *[
        F.filter(_matches(F.col("text"), PATTERNS[k], NEEDED[k]), _check(k)).alias(k) for k in KINDS],
        F.concat(F.filter(_matches(F.col("text"), NUMBER, r"[0-9][0-9().\x20/-]{6}"), lambda s: F.char_length(s.hit) >= SHORTEST),
                 _matches(F.col("text"), SPELLED, r"[(\[]\x20?at\x20?[)\]]")).alias("loose"))
    sure = F.array_sort(F.concat(*[F.transform(k, _as_kind(i)) for i, k in enumerate(KINDS)]))
    candidates = F.transform("loose", lambda s: F.struct(
        s.start.alias("start"), _loose_kind(s).alias("kind"), s.end.alias("end"), _coded(s.hit, s.before).alias("code"), _possible(s).alias("possible")))
    known = F.concat(*[F.flatten(F.transform(k, _disguised(k))) for k in KINDS])
    return found.select("row", "text", sure.alias("sure"), candidates.alias("candidates"), known.alias("known"))


def _free(candidate: Column) -> Column:
    """Whether no certain span touches the candidate."""
    return ~F.exists("sure", lambda s: (s.start < candidate.end) & (candidate.start < s.end))


def learn(found: DataFrame, precision: float = 0.95, least: int = 20) -> list[int]:
    """Feature codes whose candidates count as personal data, one number for kind and code.

    The trees are trained on the texts of one half (by hash).  In each kind, codes are accepted by
    falling score as long as ``precision`` of the other half's known examples with that score
    are right, down to the last score that has any; ``least`` must be right in all.
    """
    codes = 1
    for size in FEATURES.values():
        codes *= size
    each = found.select(
        (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("train"),
        F.explode(F.concat(
            F.transform("known", lambda c: F.struct((c.kind * codes + c.code).alias("code"), F.lit(True).alias("right"))),
            F.transform("candidates", lambda c: F.struct((c.kind * codes + c.code).alias("code"), F.when(~c.possible & _free(c), False).alias("right"))))).alias("c"))
    # One row per occurring combination: fewer than the product of the features' sizes.
    table = (each.groupBy("c.code").agg(
        *[F.count_if((F.col("train") == t) & (F.col("c.right") == c)).alias(f"{n}_{m}") for t, n in ((True, "train"), (False, "test"))
          for c, m in ((True, "yes"), (False, "no"))]).coalesce(1).checkpoint())
    value, columns = F.col("code"), []
    for name, size in reversed(FEATURES.items()):
        columns.append(F.pmod(value, F.lit(size)).cast("double").alias(name))
        value = F.floor(value / size)
    rows = VectorAssembler(inputCols=[*FEATURES, "kind"], outputCol="features").transform(table.select("*", *columns, value.cast("double").alias("kind")))
    training = rows.select("features", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("train_yes").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("train_no").cast("double").alias("weight"))))).where("weight > 0")
    labels = {r.label for r in training.select("label").distinct().collect()}
    if labels == {0.0, 1.0}:
        model = GBTClassifier(weightCol="weight", maxIter=8, maxDepth=3, seed=7).fit(training)
        scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    else:  # all alike: nothing tells candidates apart
        scored = rows.withColumn("score", F.lit(max(labels, default=0.0)))
    scored = scored.select("kind", "code", "test_yes", "test_no", "score").orderBy(F.desc("score"), "code").collect()
    accepted: list[int] = []
    for kind in range(len(KINDS)):
        own = [r for r in scored if r.kind == kind]
        right = upto = at = 0
        for _, level in groupby(own, key=lambda r: r.score):
            level = list(level)
            yes, no = sum(r.test_yes for r in level), sum(r.test_no for r in level)
            if yes < precision * (yes + no):
                break
            at, right = at + len(level), right + yes
            if yes and right >= least:
                upto = at
        accepted += [r.code for r in own[:upto]]
    return accepted


def all_spans(accepted: list[int]) -> Column:
    """The certain spans and the accepted candidates that touch none of them, by start and kind."""
    codes = 1
    for size in FEATURES.values():
        codes *= size
    plain = lambda c: F.struct(c.start.alias("start"), c.kind.alias("kind"), c.end.alias("end"))
    if not accepted:
        return F.col("sure")
    added = F.filter("candidates", lambda c: c.possible & (c.kind * codes + c.code).isin(accepted) & _free(c))
    return F.array_sort(F.concat("sure", F.transform(added, plain)))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, overlapping ones merged, replaced by its kind in brackets."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state.at + 1, span.start - state.at)
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when(span.start >= state.at, F.concat(state.out, F.array(before, F.get(names, span.kind)))).otherwise(state.out).alias("out"))

    done = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s.out, ""), F.substring(text, s.at + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced; a missing text stays missing, other columns stay."""
    found = extract(docs)
    spans = all_spans(learn(found))
    out = found.select("row", "text", spans.alias("spans")).select("row", redacted(F.col("text"), F.col("spans")).alias("clean"))
    text = F.when(F.col("row.text").isNotNull(), F.col("clean")).alias("text")
    return out.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
