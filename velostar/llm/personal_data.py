"""Personal data in texts: certain formats, and further spans that a boosted classifier accepts.

Emails, IP addresses, card numbers and phone numbers in their usual formats
are always reported.  Generous patterns propose more spans, which may overlap
and may be of several kinds.  Boosted trees learn from the certain ones,
rewritten into other formats, what such data looks like and what stands
around it, and accept proposals above a threshold that is set for each kind
on rows kept out of the training.

Everything is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.staging import staged

KINDS = ["email", "ip", "card", "phone"]

# A match begins where the last one ended or where such characters begin, and
# repeated parts never give back what they took: both keep long runs linear
# without changing what is found.
_NAME = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
CERTAIN = {
    "email": _NAME + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "mail": _NAME + r"(?: ?@ ?| ?[(\[]at[)\]] ?| at )[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[ ()./\[\]_-]{0,3}[0-9])++",
}
# A long number may be several in a row, so parts of it are proposed as well:
# those between wider gaps, and those that look like one phone or card number.
PARTS = {
    "close": r"[+(]?[0-9](?:\)?[ ./_-]?\(?[0-9])++",
    "shaped": r"(?<![0-9])(?:\(?0[0-9]{1,4}\)?[ /-]?[0-9]{5,8}|[0-9]{4}(?:[ ._/-][0-9]{4}){3})(?![0-9])",
}
CUES = {
    "email": r"(?i)(mail|contact|write|@)",
    "ip": r"(?i)(\bip\b|host|server|address|login)",
    "card": r"(?i)(card|visa|credit|account|iban)",
    "phone": r"(?i)(tel|phone|call|fax|mobil|sms)",
}
# Signs that a proposal is more than an ordinary number or phrase.
MARKS = {
    "email": r"(?i)@|[(\[](at|dot)[)\]]| dot ",
    "ip": r"[(\[]\.[)\]]",
    "phone": r"^(?:[+(]|0[0-9])",
}
DATE = r"^\(?(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:[0-9]{4}|[0-9]{2}))(?![./-]?[0-9])"
# Made-up spans that the trees also learn from, so that kinds which a corpus hardly has in a certain format are found too.
EXAMPLES = [
    (0, "ann.lee@mail.example.org"), (0, "office@example.com"), (0, "j_doe77@example.net"), (0, "info@shop.example.com"),
    (1, "192.0.2.44"), (1, "198.51.100.7"), (1, "203.0.113.250"),
    (2, "4111 1111 1111 1111"), (2, "5500-0000-0000-0004"), (2, "4012888888881881"),
    (3, "+1 (202) 555-0143"), (3, "+44 20 7946 0018"), (3, "+49 30 23125 011"),
]
ORDINARY = [
    (0, "look at example.com"), (0, "more at www.example.org"), (1, "10 20 30 40"), (1, "3-14-15-92"), (2, "1234567890123456"), (2, "1000 2000 3000 4001"),
    (3, "2024-01-15 10"), (3, "01/02/2024"), (3, "31.12.1999"), (3, "12345678"), (3, "1 000 000 000"), (3, "1999-2004"),
]
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_BLOCK = 256
# Each made-up span is learned so many times, and at least once for so many proposals.
_COPIES = 20
_PROPOSALS_PER_EXAMPLE = 2_500
FEATURES = ["kind", "digits", "groups", "first", "longest", "luhn", "marked", "date", "touches", "cue"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check: every second digit from the right doubled, digits added up."""
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: _luhn_digit(F.substring(F.reverse(digits), i, F.lit(1)).cast("int"), i))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _luhn_digit(digit: Column, i: Column) -> Column:
    return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda a, x: a + x)


def _with_matches(rows: DataFrame, name: str, pattern: str, accept, keep_context: bool) -> DataFrame:
    """Adds column ``name``: ``start, stop`` of accepted matches, in characters, and with ``keep_context`` what they say.

    A match's place follows from the lengths of all parts before it; sums
    over blocks of parts keep this cheap for texts with many matches.
    """
    gaps, found, sizes, sums = (f"_{x}" for x in ("gaps", "found", "sizes", "sums"))
    columns = rows.columns
    rows = rows.select(*columns, F.split("text", pattern, -1).alias(gaps), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(found))
    rows = rows.select("*", F.zip_with(gaps, found, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0))).alias(sizes))
    blocks = F.sequence(F.lit(0), F.floor(F.size(sizes) / _BLOCK).cast("int"))
    rows = rows.select("*", F.transform(blocks, lambda b: _total(F.slice(sizes, b * _BLOCK + 1, F.lit(_BLOCK)))).alias(sums))

    def place(m: Column) -> Column:
        i, block = m["i"], F.floor(m["i"] / _BLOCK).cast("int")
        before = _total(F.slice(sums, F.lit(1), block)) + _total(F.slice(sizes, block * _BLOCK + 1, i % _BLOCK))
        start = before + F.length(F.get(gaps, i))
        fields = [start.alias("start"), (start + F.length(m["value"])).alias("stop")]
        if keep_context:
            fields += [m["value"].alias("value"), F.right(F.get(gaps, i), F.lit(24)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after")]
        return F.struct(*fields)

    numbered = F.transform(found, lambda m, i: F.struct(i.alias("i"), m.alias("value")))
    return rows.select(*columns, F.transform(F.filter(numbered, lambda m: accept(m["value"])), place).alias(name))


def _of_kind(by_kind: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(F.col("kind") == KINDS.index(k), c) for k, c in by_kind.items()], F.lit(False))


def _features(candidates: DataFrame) -> DataFrame:
    """Adds what the trees look at: the format of ``value``, and what stands ``before`` and ``after`` it."""
    value, digits = F.col("value"), _digits(F.col("value"))
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    n = F.length(digits)
    luhn = F.when(n.between(14, 19), _luhn(digits)).otherwise(False)
    marks = {k: value.rlike(mark) for k, mark in MARKS.items()} | {"card": luhn}
    return candidates.select(
        "*", n.alias("digits"), F.size(groups).alias("groups"), F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0)).alias("first"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).alias("longest"), luhn.cast("int").alias("luhn"),
        _of_kind(marks).cast("int").alias("marked"), value.rlike(DATE).cast("int").alias("date"),
        (F.col("before").rlike(r"[\p{L}0-9_=]$") | F.col("after").rlike(r"[\p{L}0-9_]")).cast("int").alias("touches"),
        _of_kind({k: F.col("before").rlike(cue) for k, cue in CUES.items()}).cast("int").alias("cue"),
    )


def _rewritten(spans: DataFrame) -> DataFrame:
    """Certain spans as people also write them: ``text_key, kind, value, before, after`` for each of several formats."""
    value, digits = F.col("value"), _digits(F.col("value"))

    def written(*forms: Column, before: str = " ") -> Column:
        return F.array(*[F.struct(f.alias("value"), F.lit(before).alias("before")) for f in forms])

    def mail(at: str, dot: str) -> Column:
        return F.concat(F.substring_index(value, "@", 1), F.lit(at), F.replace(F.substring_index(value, "@", -1), F.lit("."), F.lit(dot)))

    def phone(length: int, form: str) -> Column:
        return F.regexp_replace(F.right(digits, F.lit(length)), "^(..)(.)(...)(.*)$", form)

    forms = [
        written(value, mail(" [at] ", " [dot] "), mail("(at)", "(dot)"), mail(" at ", " dot "), mail("[at]", ".")),
        written(value, *[F.replace(value, F.lit("."), F.lit(dot)) for dot in ("[.]", "(.)")]),
        written(value, *[F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{gap}") for gap in (".", "/", "_", " - ")]),
        F.concat(
            written(value, *[phone(n, form) for n in (9, 10) for form in ("(0$1) $2$3$4", "($1$2) $3-$4", "0$1$2/$3$4", "0$1$2 $3 $4", "0$1$2$3$4")]),
            written(*[phone(n, form) for n in (9, 10) for form in ("$1$2-$3-$4", "$1$2 $3 $4", "$1$2$3$4")], before=" phone "),
        ),
    ]
    form = F.explode(F.coalesce(*[F.when(F.col("kind") == i, f) for i, f in enumerate(forms)])).alias("form")
    return spans.select("text_key", "kind", form).select("text_key", "kind", "form.*", F.lit(" ").alias("after"))


def _examples(like: DataFrame, copies: int) -> DataFrame:
    """The made-up spans, each ``copies`` times, in all formats, and ordinary phrases and numbers; with ``label``."""

    def rows(pairs: list[tuple[int, str]]) -> DataFrame:
        listed = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(v).alias("value")) for k, v in pairs])
        copied = like.sparkSession.range(copies).select(F.xxhash64("id").alias("text_key"), F.explode(listed).alias("x"))
        return copied.select("text_key", "x.*")

    ordinary = rows(ORDINARY).select("text_key", "kind", "value", F.lit(" ").alias("before"), F.lit(" ").alias("after"), F.lit(0.0).alias("label"))
    return _rewritten(rows(EXAMPLES)).withColumn("label", F.lit(1.0)).unionByName(ordinary)


def _candidates(found: DataFrame) -> DataFrame:
    """All proposals and parts of them, once for each kind that they may be.

    ``own`` and ``other`` tell whether exactly this is a certain span of the
    same or of another kind, ``clear`` whether it overlaps none.
    """

    def near(start: Column, stop: Column, spans: str) -> Column:
        return F.filter(spans, lambda b: (b["start"] < stop) & (b["stop"] > start))

    def proposals(name: str) -> Column:
        return F.transform(name, lambda c: F.struct(F.lit(name == "mail").alias("mail"), near(c["start"], c["stop"], "base").alias("near"), c.alias("c")))

    listed = found.filter("size(mail) + size(number) > 0").select("id", "text_key", F.explode(F.concat(*map(proposals, PROPOSED))).alias("p"))
    whole = listed.select("id", "text_key", "p.mail", "p.near", "p.c.*")
    longer = whole.filter(~F.col("mail") & (F.length(_digits(F.col("value"))) > 10)).withColumnRenamed("value", "text")
    for name, pattern in PARTS.items():
        longer = _with_matches(longer, name, pattern, lambda v: F.length(_digits(v)).between(7, 19), True)
    part = longer.select("*", F.explode(F.concat(*PARTS)).alias("c"))
    parts = part.select(
        "id", "text_key", "mail", "near", (F.col("start") + F.col("c.start")).alias("start"), (F.col("start") + F.col("c.stop")).alias("stop"), "c.value",
        F.right(F.concat("before", F.left("text", F.col("c.start"))), F.lit(24)).alias("before"),
        F.when(F.col("c.stop") < F.length("text"), F.substring("text", F.col("c.stop") + 1, F.lit(1))).otherwise(F.col("after")).alias("after"),
    )
    value = F.col("value")
    groups, n = F.filter(F.split(value, "[^0-9]+"), lambda g: g != ""), F.length(_digits(value))
    address = (F.size(groups) == 4) & F.forall(groups, lambda g: (F.length(g) <= 3) & (g.try_cast("int") <= 255))
    numbers = F.array(F.when(address, 1), F.when(n.between(14, 19), 2), F.when(n.between(7, 15), 3))
    kinds = F.when(F.col("mail"), F.array(F.lit(0))).otherwise(F.array_compact(numbers))
    both = whole.unionByName(parts).dropDuplicates(["id", "text_key", "start", "stop"])
    both = both.withColumn("near", near(F.col("start"), F.col("stop"), "near")).withColumn("kind", F.explode(kinds))
    same = F.filter("near", lambda b: (b["start"] == F.col("start")) & (b["stop"] == F.col("stop")))
    own = F.exists(same, lambda b: b["kind"] == F.col("kind"))
    return both.select("id", "text_key", "start", "stop", "kind", "value", "before", "after", own.alias("own"), (~own & (F.size(same) > 0)).alias("other"), (F.size("near") == 0).alias("clear"))


def _known(candidates: DataFrame) -> DataFrame:
    """What the trees learn from all proposals: ``label, held`` and the features, with ``n``, how often each combination occurs.

    Certain spans, also rewritten into other formats, are what to find.
    Certain spans of another kind and proposals with neither a mark nor a cue
    are what to leave.  Nothing is learned from all others.  The features are
    small numbers, so there are few combinations, however many proposals.
    """
    plain = F.col("clear") & ((F.col("touches") == 1) | (F.col("date") == 1) | ((F.col("marked") == 0) & (F.col("cue") == 0)))
    ordinary = _features(candidates).filter(F.col("other") | plain).select("text_key", *FEATURES, F.lit(0.0).alias("label"))
    wanted = _features(_rewritten(candidates.filter("own"))).select("text_key", *FEATURES, F.lit(1.0).alias("label"))
    return _counted(ordinary.unionByName(wanted))


def _counted(known: DataFrame) -> DataFrame:
    held = F.pmod(F.xxhash64("text_key", F.lit(3)), F.lit(4)) == 0
    return known.groupBy("label", held.alias("held"), *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n"))


def _accepted(candidates: DataFrame, precision: float) -> DataFrame:
    """The proposals that the trees accept and that overlap nothing certain: ``id, text_key, kind, start, stop``."""
    # The made-up examples keep their share among many proposals.
    share = max(1.0, candidates.count() / _PROPOSALS_PER_EXAMPLE / _COPIES)
    examples = _counted(_features(_examples(candidates, _COPIES)).select("text_key", *FEATURES, "label")).withColumn("n", F.col("n") * share)
    known = staged(_known(candidates).unionByName(examples), "personal-data-training")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = assembler.transform(known).select("kind", "label", "features", "held", "n")
    model = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, seed=2, weightCol="n").fit(known.filter("not held").select("label", "features", "n"))
    chance = vector_to_array("probability")[1]
    steps = F.floor(chance * 20).cast("int").alias("step")
    tested = model.transform(known.filter("held")).groupBy("kind", steps).agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")).collect()
    limits = {}
    for kind in range(len(KINDS)):
        n = right = 0.0
        for r in sorted((r for r in tested if r.kind == kind), key=lambda r: -r.step):
            n, right = n + r.n, right + r.right
            if right >= precision * n and r.step >= 10:
                limits[kind] = r.step / 20
    over = reduce(lambda a, b: a | b, [(F.col("kind") == k) & (chance >= v) for k, v in limits.items()], F.lit(False))
    return model.transform(assembler.transform(_features(candidates.filter("clear")))).filter(over).select("id", "text_key", "kind", "start", "stop")


def _apart(spans: Column) -> Column:
    """Spans ordered by start, the longest first, without those that overlap one kept before."""
    none = F.slice(spans, 1, 0)
    return F.aggregate(spans, none, lambda kept, s: F.when(F.coalesce(F.get(kept, F.size(kept) - 1)["stop"] > s["start"], F.lit(False)), kept).otherwise(F.concat(kept, F.array(s))))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.98) -> DataFrame:
    """``id_col``, a count for each kind, ``base_sha256`` and ``spans`` for each row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the certain
    spans.  ``base_sha256`` is the SHA-256 of these, written
    ``kind:start:end`` and joined by commas; positions count characters.
    ``spans`` lists them and the accepted proposals in the same way, ordered
    by start and then kind.

    Added spans are, for example, ``(030) 1234567`` or ``ann [at] example
    [dot] org``.  They overlap neither certain spans nor each other; of
    overlapping ones the first and then the longest stays.

    The trees learn from all proposals, the certain ones in several formats,
    and some made-up examples.  A kind's
    threshold is the lowest at which ``precision`` of the held-out examples
    above it are right; a kind that never reaches it gets no further spans.
    A null text counts as an empty one; null and repeated ids keep their rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("text_key"), "text")
    for kind, pattern in CERTAIN.items():
        rows = _with_matches(rows, kind, pattern, lambda v, k=kind: _valid(k, v), False)
    for name, pattern in PROPOSED.items():
        long = (lambda v: F.length(_digits(v)) >= 4) if name == "number" else (lambda v: F.lit(True))
        rows = _with_matches(rows, name, pattern, long, True)

    def of_kind(i: int) -> Column:
        return F.transform(KINDS[i], lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["stop"].alias("stop")))

    base = F.concat(*map(of_kind, range(len(KINDS))))
    found = staged(rows.select("id", "text_key", *KINDS, "mail", "number", F.sort_array(base).alias("base")), "personal-data")

    more = _accepted(staged(_candidates(found), "personal-data-candidates"), precision)
    ordered = F.array_sort(F.collect_list(F.struct("start", (-F.col("stop")).alias("back"), "kind", "stop")))
    more = more.groupBy("id", "text_key").agg(F.transform(_apart(ordered), lambda s: F.struct(s["start"], s["kind"], s["stop"])).alias("more"))
    more = more.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "more")
    both = found.join(more, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    spans = F.sort_array(F.concat("base", F.coalesce("more", F.slice("base", 1, 0))))
    return both.select(
        F.col("id").alias(id_col), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(spans).alias("spans")
    )
