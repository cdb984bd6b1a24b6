"""Personal data in texts: generated candidates, judged by gradient-boosted trees.

Strict formats (email, ip, card, phone) are always redacted. Beyond them, high-recall
generators propose spans that may overlap: long tokens that mix letters and digits,
words assigned to a name like "password", and runs of digits. Boosted trees judge each by its format and its context,
and those above a threshold calibrated on held-out examples are redacted as
well. Everything is column expressions and Spark's own tree learner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import bound
from strata.session import materialize, read_table

LOCAL = "[A-Za-z0-9._%+-]"
#: Strict formats in the order of the digest. A look-behind (or the end of the last match) keeps long runs from being tried at every place.
BASE = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of further candidates.
MORE = {
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}+",
    "number": r"(?<![0-9A-Za-z.])(?:\(?[0-9]++(?:[\x20().-]{1,2}[0-9]++){1,6}+|[0-9]{7,15}+(?![0-9A-Za-z]))",
}
KINDS = [*BASE, *MORE]
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Characters of context on either side of a candidate.
CONTEXT = 24
SECRET_WORDS = r"(?i)(?:pass(?:word|wd|phrase)?|token|secret|credentials?|(?:api|access|private)[ _-]?key|bearer|auth)[\x22'\x20:=]*$"
ASSIGNED = r"(?i)(?:pass(?:word|wd|phrase)?|token|secret|credentials?|key)[\x22'\x20]*[=:][\x22'\x20]*$"
PHONE_WORDS = r"(?i)(?:tel(?:ephone|efon)?|phone|call|mobile|cell|fax|sms|whatsapp)\b[.:\x20(]*$"
OTHER_WORDS = r"(?i)(?:order|invoice|version|release|isbn|issn|page|pages|no|nr|number|commit|sha|build|section|from|between|on)\b[.:#\x20]*$"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern in order, each with the length of the text since the last one and its context."""

    def described(parts: Column) -> Column:
        return F.transform(
            parts["found"],
            lambda m, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("i"),
                m.alias("span"),
                F.length(F.get(parts["gaps"], i)).cast("bigint").alias("gap"),
                F.right(F.get(parts["gaps"], i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(parts["gaps"], i + 1), F.lit(CONTEXT)).alias("after"),
            ),
        )

    return bound(F.struct(F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"), F.split(text, pattern, -1).alias("gaps")), described)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, kind, start, end, span, before, after, strict`` of all generated spans.

    Positions count code points, the end is exclusive. ``strict`` marks spans of the strict formats;
    matches that fail a strict format's check (Luhn digits of a card, octets up to 255, number of digits) are left out.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*(_spans(text, kind, pattern) for kind, pattern in {**BASE, **MORE}.items()))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.col("text").rlike("[0-9@=:]"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "text_hash", "row", F.inline(found))
    size = F.length("span").cast("bigint")
    end = F.sum(F.col("gap") + size).over(Window.partitionBy("row", "kind").orderBy("i"))
    digits = F.regexp_replace("span", "[^0-9]", "")
    n = F.length(digits)
    valid = (
        F.when(F.col("kind") == "ip", F.col("span").rlike(OCTETS))
        .when(F.col("kind") == "card", n.between(13, 19) & F.call_function("luhn_check", F.when(n.between(13, 19), digits).otherwise("1")))
        .when(F.col("kind") == "phone", n.between(9, 15))
        .when(F.col("kind") == "secret", F.col("span").rlike("[A-Za-z]") & (F.col("span").rlike("[0-9]") | F.col("before").rlike(ASSIGNED)))
        .when(F.col("kind") == "number", n.between(7, 15))
        .otherwise(F.lit(True))
    )
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - size).where(valid)
    once = placed.dropDuplicates(["doc_id", "text_hash", "kind", "start"])
    return once.select("doc_id", "text_hash", "kind", "start", "end", "span", "before", "after", F.col("kind").isin(*BASE).alias("strict"))


def features(spans: DataFrame) -> DataFrame:
    """Add ``features`` (a vector) of format and context to ``span, before, after``."""
    span = F.col("span")
    size = F.length(span)
    count = lambda signs: F.length(F.regexp_replace(span, f"[^{signs}]", ""))
    named = {
        "size": size,
        "digits": count("0-9") / size,
        "upper": count("A-Z") / size,
        "lower": count("a-z") / size,
        "changes": F.regexp_count(span, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) / size,
        "groups": F.regexp_count(span, F.lit("[0-9]+")),
        "n_digits": count("0-9"),
        "distinct": F.size(F.array_distinct(F.split(F.left(span, F.lit(64)), ""))) / F.least(size, F.lit(64)),
        "hex": span.rlike("^[0-9a-fA-F]+$").cast("int"),
        "bracket": span.startswith("(").cast("int"),
        "assigned": F.col("before").rlike("[=:][\\x20\\x22']*$").cast("int"),
        "secret": F.col("before").rlike(SECRET_WORDS).cast("int"),
        "phone": F.col("before").rlike(PHONE_WORDS).cast("int"),
        "other": F.col("before").rlike(OTHER_WORDS).cast("int"),
    }
    wide = spans.withColumns({f"_{k}": v.cast("double") for k, v in named.items()})
    return VectorAssembler(inputCols=[f"_{k}" for k in named], outputCol="features").transform(wide).drop(*(f"_{k}" for k in named))


def examples(spark: SparkSession, n: int = 12_000) -> DataFrame:
    """``id, span, before, after, label``: ``n`` invented spans with context, half of them personal or secret.

    Personal: access keys, passwords, tokens, and telephone numbers as written at home. Not:
    identifiers in prose, commit hashes, dates, years, versions, order and book numbers.
    """
    digest = lambda salt: F.sha2(F.concat_ws("-", "id", F.lit(salt)), 256)
    digits = lambda salt, k: F.lpad((F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**k))).cast("string"), k, "0")
    pick = lambda salt, *of: F.element_at(F.array(*(F.lit(x) if isinstance(x, str) else x for x in of)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(of))) + 1).cast("int"))
    key = F.upper(F.translate(F.left(digest(1), F.lit(16)), "0123456789abcdef", "QZK3WX7JRP5MTB2V"))
    letters = F.left(F.translate(digest(26), "0123456789", "ghijklmnop"), pick(27, "12", "14", "18").cast("int"))
    phone = pick(2, digits(28, 10), F.concat(F.lit("0"), digits(28, 9)), F.concat(F.lit("("), digits(3, 3), F.lit(") "), digits(4, 3), F.lit("-"), digits(5, 4)), F.concat_ws("-", digits(3, 3), digits(4, 3), digits(5, 4)), F.concat_ws(" ", digits(3, 4), digits(4, 3), digits(5, 3)))
    hexes = F.left(digest(6), pick(7, "16", "20", "32", "40").cast("int"))
    yes = [
        (F.concat(pick(8, "AKIA", "ASIA", "SK", "key-"), key), pick(9, "and the ", "use ", " of ", "access key ", "")),
        (hexes, pick(10, 'token = "', "password=", "secret: ", "api_key=", "Bearer ", "auth token ")),
        (letters, pick(29, "password: ", "password=", 'secret = "', "passphrase: ", "token: ")),
        (phone, pick(11, "call ", "Tel. ", "phone: ", "mobile ", "or at ", "reach me, ")),
    ]
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(F.xxhash64("id", F.lit(12)), F.lit(15_000)).cast("int"))
    no = [
        (F.concat(pick(13, "section", "figure-and-table-", "chapter_", "windows-server-", "covid-vaccine-"), digits(14, 3)), pick(15, "see ", "the ", "in ", "")),
        (hexes, pick(16, "commit ", "sha ", "build ")),
        (pick(17, F.date_format(day, "yyyy-MM-dd"), F.date_format(day, "dd.MM.yyyy"), F.date_format(day, "yyyy-MM-dd HH")), pick(18, "on ", "from ", "since ", "the ", "")),
        (digits(30, 10), pick(31, "order ", "invoice no ", "number ", "id ", "worth ", "about ", "")),
        (pick(19, F.concat_ws("-", digits(20, 4), digits(21, 4)), F.concat_ws(".", digits(20, 2), digits(21, 3), digits(22, 3)), F.concat_ws("-", F.lit("978"), digits(20, 1), digits(21, 5), digits(22, 3), digits(23, 1))), pick(24, "order no ", "ISBN ", "version ", "pages ", "about ", "")),
    ]
    made = [(F.pmod("id", F.lit(2)) == 1, yes), (F.pmod("id", F.lit(2)) == 0, no)]
    choose = lambda part: F.coalesce(*(F.when(is_, pick(25, *(x[part] for x in of))) for is_, of in made))
    return spark.range(0, n, 1, 4).select("id", choose(0).alias("span"), choose(1).alias("before"), F.lit(" and").alias("after"), F.pmod("id", F.lit(2)).cast("double").alias("label"))


def train(labelled: DataFrame, precision: float = 0.98) -> tuple[GBTClassificationModel, float]:
    """Boosted trees from ``id, span, before, after, label``, and the lowest threshold that is precise enough.

    A quarter of the rows, by hash of ``id``, is held out: the threshold is the lowest in steps of 0.05 from
    which at least ``precision`` of the held-out spans found are personal; 1 if there is none.
    """
    rows = materialize(features(labelled).select("features", "label", (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("held")), "examples")
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=1).fit(rows.where("not held"))
    scored = model.transform(rows.where("held")).select("label", score(F.col("probability")).alias("score"))
    steps = [s / 20 for s in range(6, 20)]
    found = scored.agg(*(F.avg(F.when(F.col("score") >= s, F.col("label"))) for s in steps)).first()
    return model, next((s for i, s in enumerate(steps) if all((p or 0) >= precision for p in found[i:] if p is not None) and found[i] is not None), 1.0)


def score(probability: Column) -> Column:
    return vector_to_array(probability)[1]


def personal_spans(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, text_hash, kind, start, end, strict`` of the spans of ``docs`` (``doc_id, text``) to redact.

    Strict spans always, others (kinds ``secret`` and ``number``) if the trees trained on ``labelled``
    (:func:`examples` by default) score them above the calibrated threshold and no strict span
    overlaps them. Null and empty texts have none; rows that repeat an id and a text are one document.
    """
    model, threshold = train(examples(docs.sparkSession) if labelled is None else labelled)
    found = materialize(candidates(docs), "candidates")
    strict, more = found.where("strict"), found.where("not strict")
    judged = model.transform(features(more)).where(score(F.col("probability")) >= threshold)
    taken = strict.select(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "text_hash", "start", "end")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    apart = judged.join(taken, same & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end")), "left_anti")
    columns = ["doc_id", "text_hash", "kind", "start", "end", "strict"]
    return strict.select(*columns).unionByName(apart.select(*columns))


def document_pii(spark: SparkSession, root: str) -> DataFrame:
    """Spans to redact in every document.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` cover the strict spans, ``spans`` all, as ``kind:start:end`` by kind, then start.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    order = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct(order.alias("order"), "start", F.concat_ws(":", "kind", "start", "end").alias("name"))
    listed = lambda only: F.array_join(F.transform(F.array_sort(F.collect_list(F.when(only, span))), lambda s: s["name"]), ",")
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE]
    found = personal_spans(docs).groupBy("doc_id", "text_hash").agg(*counts, listed(F.col("strict")).alias("base"), listed(F.lit(True)).alias("spans"))
    found = found.withColumnRenamed("doc_id", "_id")
    joined = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("text_hash")), "left")
    zero = [F.coalesce(f"n_{k}", F.lit(0).cast("bigint")).alias(f"n_{k}") for k in BASE]
    return joined.select("doc_id", *zero, F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
