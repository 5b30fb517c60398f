"""Personal data: well-formed identifiers, and others that stand where such ones stand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.state import stored
from switchyard.llm.texts import SPACE_RUN, bound

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")

# Possessive forms, and no start inside a run that already failed, keep the search linear in
# texts of any length; they match what the plain patterns match.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    EMAIL: rf"(?:\G|(?<!{_LOCAL})){_LOCAL}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Anything that may be an identifier: a word with a digit or @, and the number groups after it.
_WORD = r"\x20\x09-\x0D"
LOOSE = rf"(?<![^{_WORD}])[^{_WORD}0-9@]*+[0-9@][^{_WORD}]*+(?:\x20[().0-9-]++(?![^{_WORD}]))*+"

# Words next to an identifier that may announce it, and words farther off to compare with.
NEAR, FAR = 1, 5
# Characters looked at for these words.
AROUND = 200


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the sum ends in 0."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(worth, F.lit(0), lambda s, d: s + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {
        EMAIL: F.lit(True),
        IP: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        CARD: F.when(size.between(16, 19), _passes_luhn(value)).otherwise(False),
        PHONE: size.between(8, 15),
    }[kind]


def running_sums(values: Column) -> Column:
    """The sum of an array of int up to each element. It is taken within blocks and then over the
    blocks, as appending to one array of n elements would copy it n times."""

    def sums(part: Column, first: int | None = None) -> Column:
        start = F.array() if first is None else F.array(F.lit(first))
        last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
        return F.aggregate(part, start.cast("array<int>"), lambda done, x: F.array_append(done, last(done) + x))

    def in_blocks(values: Column) -> Column:
        side = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), side)
        return F.transform(starts, lambda start: sums(F.slice(values, start, side)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda part: F.coalesce(F.get(part, F.size(part) - 1), F.lit(0)))
        add = lambda before: F.transform(blocks, lambda part, k: F.transform(part, lambda x: x + F.get(before, k)))
        return F.flatten(bound(sums(totals, 0), add))

    return bound(bound(values, in_blocks), joined)


def _spans(text: Column, pattern: str, around: bool = False) -> Column:
    """Matches with their start and end in code points: what lies between matches, and the
    matches themselves, add up to the position. With ``around``, also the words near by."""

    def spans(between: Column, found: Column, ends: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            end = F.get(ends, i)
            fields = [(end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")]
            if around:
                before = F.split(F.trim(F.regexp_replace(F.right(F.get(between, i), F.lit(AROUND)), SPACE_RUN, " ")), " ")
                after = F.split(F.trim(F.regexp_replace(F.left(F.get(between, i + 1), F.lit(AROUND)), SPACE_RUN, " ")), " ")
                fields += [F.reverse(before).alias("before"), after.alias("after")]
            return F.struct(*fields)

        return F.transform(found, one)

    both = F.struct(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found")
    )

    def placed(b: Column) -> Column:
        sizes = F.transform(b["found"], lambda value, i: F.length(F.get(b["between"], i)) + F.length(value))
        return bound(running_sums(sizes), lambda ends: spans(b["between"], b["found"], ends))

    return bound(both, placed)


def well_formed(text: Column, kind: str) -> Column:
    """Valid identifiers of ``kind`` in a text, leftmost first and without overlap: an array of
    (start, end, value), positions in code points, end exclusive. A match that is not valid is
    dropped, and the search goes on behind it."""
    sign = {EMAIL: text.contains("@"), PHONE: text.contains("+")}.get(kind, text.rlike("[0-9]"))
    spans = F.filter(_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(sign, spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _looks_like(value: Column) -> Column:
    """The kind whose form a loose identifier comes close to, or null."""
    size = F.length(_digits(value))
    numbers = value.rlike(r"^[+(]?[0-9][\x20().0-9-]*[0-9]$")
    return (
        F.when(value.rlike(r"^[^@]*[A-Za-z][^@]*@[^@]*[A-Za-z][^@]*$"), EMAIL)
        .when(value.rlike(r"^[0-9]{1,3}(?:[.:-][0-9]{1,3}){3}$"), IP)
        .when(numbers & size.between(16, 19), CARD)
        .when(numbers & size.between(9, 15), PHONE)
    )


def _discovered(places: DataFrame, confidence: float, support: int) -> DataFrame:
    """Unseen identifiers among ``places`` (row, kind, value, known, near, far).

    A pattern is a kind and a word next to its identifiers. Its score is the mean score of the
    identifiers it stands with, times how much more often the word stands next to identifiers
    than a few words away, where common words are as frequent. An identifier's score is that
    of its best pattern, or 1 if well-formed. Scores pass to and fro, and only rise, until a
    round raises them by less than a thousandth in all and finds no new identifier.
    """
    pairs = places.select("kind", "value", "known", F.explode("near").alias("word"))
    away = places.select("kind", F.explode("far").alias("word")).groupBy("kind", "word").agg(F.count("*").alias("away"))
    graph = stored(
        pairs.groupBy("kind", "word", "value").agg(F.max("known").alias("known"), F.count("*").alias("n"))
    )
    special = graph.groupBy("kind", "word").agg(F.sum("n").alias("n"), F.count("*").alias("values")).filter(
        F.col("values") >= support
    ).join(away, ["kind", "word"], "left").select(
        "kind", "word", (F.col("n") / (F.col("n") + F.coalesce("away", F.lit(0)) / FAR)).alias("special")
    )
    special = stored(special)
    scores = graph.select("kind", "value", F.col("known").cast("double").alias("score")).groupBy("kind", "value").agg(F.max("score").alias("score"))
    reached = F.count_if(F.col("score") >= confidence), F.coalesce(F.sum("score"), F.lit(0.0))
    before, now = None, scores.agg(*reached).first()
    while before is None or now[0] > before[0] or now[1] > 1.001 * before[1]:
        patterns = (
            graph.join(scores, ["kind", "value"])
            .groupBy("kind", "word")
            .agg(F.avg("score").alias("score"))
            .join(special, ["kind", "word"])
            .select("kind", "word", (F.col("score") * F.col("special")).alias("pattern"))
        )
        scores = stored(
            graph.join(patterns, ["kind", "word"], "left")
            .groupBy("kind", "value")
            .agg(F.greatest(F.max(F.col("known").cast("double")), F.coalesce(F.max("pattern"), F.lit(0.0))).alias("score"))
        )
        before, now = now, scores.agg(*reached).first()
    return scores.filter(F.col("score") >= confidence).select("kind", "value")


def _places(found: DataFrame) -> DataFrame:
    """Candidates of ``found`` (doc_id, text_key, base, loose) that overlap a well-formed
    identifier (known, with its kind) or look like one: one row each, with the words near by."""
    row = ["doc_id", "text_key"]
    seen = F.flatten(F.array(*(F.transform(F.col(f"base.{k}"), _labelled(k)) for k in KINDS)))
    loose = found.select(*row, F.explode("loose").alias("l")).select(
        *row, F.col("l.start").alias("start"), F.col("l.end").alias("end"), F.lit(None).cast("string").alias("kind"),
        F.regexp_replace("l.value", r"[.,;:!?)]+$", "").alias("value"),
        F.filter(_sides(1, NEAR), lambda w: w != "").alias("near"),
        F.filter(_sides(1 + NEAR, FAR), lambda w: w != "").alias("far"),
    )
    spans = found.filter(F.size("loose") > 0).select(*row, F.explode(seen).alias("s")).select(*row, "s.start", "s.end", "s.kind")
    # Of the identifiers that begin up to a candidate's start the one that ends last, and of
    # those that begin later the first, tell whether any overlaps it.
    def so_far(order: Column):
        return W.partitionBy(*row).orderBy(order).rangeBetween(W.unboundedPreceding, W.currentRow)

    is_span = F.col("kind").isNotNull()
    up_to = F.max(F.when(is_span, F.struct("end", "kind"))).over(so_far(F.col("start")))
    later = F.min(F.when(is_span, F.struct("start", "kind"))).over(so_far(F.desc("start")))
    kind = F.when(F.col("up_to.end") > F.col("start"), F.col("up_to.kind")).when(
        F.col("later.start") < F.col("end"), F.col("later.kind")
    )
    return (
        loose.unionByName(spans, allowMissingColumns=True)
        .withColumns({"up_to": up_to, "later": later})
        .filter("value is not null")
        .withColumn("kind", kind)
        .withColumn("known", F.col("kind").isNotNull())
        .withColumn("kind", F.coalesce("kind", _looks_like(F.col("value"))))
        .filter("kind is not null")
        .select(*row, "kind", "value", "known", "start", (F.col("start") + F.length("value")).alias("end"), "near", "far")
    )


def find_personal_data(
    docs: DataFrame, confidence: float = 0.8, support: int = 5
) -> DataFrame:
    """Find emails, ip addresses, card and phone numbers in the whole texts of ``docs``.

    Well-formed identifiers are found by pattern and always stay. They are the seeds of a
    bootstrap: the words next to them become patterns, scored on the graph of patterns and
    identifiers, and a pattern of high confidence discovers identifiers in other forms, such as
    a phone number without its country. ``support`` is the number of different identifiers a
    pattern needs, ``confidence`` the least score of what is added.

    Returns doc_id, base (struct of the four arrays of spans) and added (array of kind, start,
    end), one row per input row. A null text counts as empty. Repeated rows have the same
    spans. Rows without doc_id are searched like any other. Other columns are ignored. An
    empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    loose = F.when(text.rlike("[0-9@]"), _spans(text, LOOSE, around=True))
    found = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text")).select(
            "doc_id", "text_key", F.struct(*(well_formed(text, k).alias(k) for k in KINDS)).alias("base"), loose.alias("loose")
        )
    )
    places = stored(_places(found))
    new = (
        places.filter("not known")
        .join(_discovered(places, confidence, support), ["kind", "value"])
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "added")
    )
    return found.join(
        new, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left"
    ).select("doc_id", "base", F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("added"))


def _labelled(kind: str):
    """Gives a span its kind."""
    return lambda s: F.named_struct(
        F.lit("kind"), F.lit(kind), F.lit("start"), s["start"], F.lit("end"), s["end"]
    )


def _sides(first: int, count: int) -> Column:
    """Words before and after an identifier, from the ``first`` on, marked by their side."""
    before = F.transform(F.slice("l.before", first, count), lambda w: F.when(w != "", F.concat(F.lit("<"), F.lower(w))).otherwise(""))
    after = F.transform(F.slice("l.after", first, count), lambda w: F.when(w != "", F.concat(F.lit(">"), F.lower(w))).otherwise(""))
    return F.concat(before, after)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_spans(with_added: bool = True) -> Column:
    """The result's spans by kind as listed in KINDS, then by start."""
    parts = []
    for kind in KINDS:
        spans = F.transform(F.col(f"base.{kind}"), _labelled(kind))
        if with_added:
            own = F.filter("added", _is(kind))
            spans = F.array_sort(F.concat(spans, own))
        parts.append(spans)
    return F.flatten(F.array(*parts))


def _is(kind: str):
    return lambda s: s["kind"] == kind
