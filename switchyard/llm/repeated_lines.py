"""Repeated passages: runs of words that an earlier place in the corpus already has."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.state import stored
from switchyard.llm.texts import SPACE_RUN, WORD, bound

# One word in so many marks the windows that hold it, by its own hash and the next word's; where
# there is none for a whole window, one in SECOND_EVERY does. Both are powers of two.
MARK_EVERY = 16
SECOND_EVERY = 8


def _word_hashes(text: Column) -> Column:
    # Splitting at one plain character is much faster than at a pattern.
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.transform(F.array_remove(F.split(text, " "), ""), lambda word: F.xxhash64(word))


def _fingerprints(hashes: Column, min_words: int, gram: int) -> Column:
    """What stands for each ``min_words`` words in a row: the place of one of them.

    Of the words that ``gram`` words can follow, the first that is marked counts; without one, the
    first with a second mark, and without that the window's own first word. So equal windows have
    their place at the same word, and no words need to be compared.

    Returns (first, word) for windows that have a place in common: the first of them, and the place.
    """
    reach = min_words - gram + 1
    end = F.size(hashes) - gram + 1

    def marked(words: Column, before: Column, every: int, rest: int) -> Column:
        """Places of the words with this mark; ``before`` words stand before ``words``."""

        def mark(h: Column, i: Column) -> Column:
            mixed = h.bitwiseXOR(F.shiftright(F.get(hashes, i + before + 1), 1))
            return F.when(mixed.bitwiseAND(F.lit(every - 1)) == rest, i + before)

        return F.filter(F.transform(words, mark), lambda i: i < end)

    def place(first: Column, word: Column) -> Column:
        return F.struct(first.cast("int").alias("first"), word.cast("int").alias("word"))

    def each_with_next(edges: Column, use: Callable[[Column, Column], Column]) -> Column:
        pairs = F.slice(edges, 1, F.size(edges) - 1)
        return F.flatten(F.transform(pairs, lambda edge, i: use(edge, F.get(edges, i + 1))))

    def until_next(edge: Column, after: Column) -> Column:
        last = after - reach  # windows from edge + 1 to this one hold no marked word
        own = F.array(place(F.greatest(edge + 1, last + 1), after))

        def until_second(edge: Column, second: Column) -> Column:
            bare = F.least(second - reach, last)  # nor a second mark, to this one
            alone = F.when(bare > edge, F.transform(F.sequence(edge + 1, bare), lambda s: place(s, s)))
            first = F.greatest(edge + 1, second - reach + 1)
            held = F.when(first <= last, F.array(place(first, second)))
            none = F.array().cast("array<struct<first: int, word: int>>")
            return F.concat(F.coalesce(alone, none), F.coalesce(held, none))

        words = F.slice(hashes, edge + 2, after - edge - 1)
        inner = marked(words, edge + 1, SECOND_EVERY, SECOND_EVERY // 2)
        found = bound(
            F.concat(F.array(edge), inner, F.array(after)), lambda edges: each_with_next(edges, until_second)
        )
        return F.when(last > edge, F.concat(found, own)).otherwise(own)

    known = marked(hashes, F.lit(0), MARK_EVERY, 0)
    places = bound(F.concat(F.array(F.lit(-1)), known, F.array(end)), lambda edges: each_with_next(edges, until_next))
    return F.filter(places, lambda x: x["first"] <= F.size(hashes) - min_words)


def _without_words(text: Column, starts: Column, min_words: int) -> Column:
    """What is left of ``text`` without the ``min_words`` words from each of ``starts``, and the
    numbers of the lines that lost all their words and go as a whole."""
    lines = F.split(text, "\n")
    piece = rf"(?:^{SPACE_RUN})?{WORD}(?:{SPACE_RUN})?"

    # Words with the white space after them, and after each line its end, which has its number.
    def tokens_of(line: Column, number: Column) -> Column:
        words = F.regexp_extract_all(line, F.lit(piece), F.lit(0))
        end = F.struct(F.when(F.size(words) == 0, F.concat(line, F.lit("\n"))).otherwise("\n").alias("text"), number.alias("line"))
        no_line = F.lit(None).cast("int").alias("line")
        return F.concat(F.transform(words, lambda w: F.struct(w.alias("text"), no_line)), F.array(end))

    def cut(tokens: Column) -> Column:
        places = F.filter(
            F.transform(tokens, lambda t, i: F.when(t["line"].isNull(), i)), lambda i: i.isNotNull()
        )

        # Each start deletes up to the next one at most, so that no word is listed twice.
        def gone(places: Column) -> Column:
            def span(starts: Column) -> Column:
                def one(start: Column, i: Column) -> Column:
                    after = F.coalesce(F.get(starts, i + 1) - start, F.lit(min_words))
                    return F.slice(places, start + 1, F.least(after, F.lit(min_words)))

                return F.flatten(F.transform(starts, one))

            return bound(F.array_sort(starts), span)

        left = F.array_except(F.sequence(F.lit(0), F.size(tokens) - 1), bound(places, gone))

        def emptied(left: Column) -> Column:
            def end_of_emptied(at: Column, i: Column) -> Column:
                before = F.when(i > 0, F.get(left, i - 1)).otherwise(-1)
                after_end = (before < 0) | F.get(tokens, before)["line"].isNotNull()
                return F.get(tokens, at)["line"].isNotNull() & (before < at - 1) & after_end

            ends = F.filter(left, end_of_emptied)
            return bound(
                ends,
                lambda ends: F.struct(
                    F.array_join(F.transform(F.array_except(left, ends), lambda i: F.get(tokens, i)["text"]), "").alias("text"),
                    F.transform(ends, lambda i: F.get(tokens, i)["line"]).alias("removed"),
                ),
            )

        return bound(left, emptied)

    found = bound(F.flatten(F.transform(lines, tokens_of)), cut)
    # The last line has no line break of its own.
    return bound(
        found,
        lambda x: F.struct(
            F.substring(x["text"], F.lit(1), F.greatest(F.length(x["text"]) - 1, F.lit(0))).alias("text"),
            x["removed"].alias("removed"),
        ),
    )


def _without_lines(text: Column) -> Column:
    """The same for a text that loses every word: lines without words are left."""
    lines = F.split(text, "\n")
    worded = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(WORD), i)), lambda i: i.isNotNull())
    return F.struct(
        F.array_join(F.filter(lines, lambda x: ~x.rlike(WORD)), "\n").alias("text"), worded.alias("removed")
    )


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete from ``docs`` (doc_id, text) every run of words that repeats an earlier one.

    A run counts from ``min_words`` words, wherever in a line it begins or ends; white space and
    line breaks don't matter. Every ``min_words`` words in a row that stand at an earlier place
    too, by doc_id and position, are deleted; together they make up the whole repeated run. The
    first occurrence always stays, also where a run overlaps itself.

    Windows of ``min_words`` words that share a fingerprint, a marked word in them, go together as
    one span. Equal fingerprints are brought together. Where all spans around one are equal, the
    later ones are repeated as a whole. Only where they differ, at the ends of repeated runs,
    are the single windows of each different span compared, to extend the match to its last word.

    ``min_words`` is 4 at least, as a word's mark depends on two.

    Returns doc_id, text (what is left), n_lines, removed (numbers of the lines that lost all
    their words and were deleted, from 0, in order), one row per input row. A line that loses
    some of its words keeps the others. A null text stays null and has no lines. Rows repeated
    with id and text count as one place and keep the same words. Rows without doc_id come before
    all others. Other columns are ignored. An empty table gives an empty result.
    """
    if min_words < 4:
        raise ValueError("min_words must be 4 at least")
    gram = max(2, min_words // 4)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def spans(hashes: Column) -> Column:
        def described(places: Column) -> Column:
            def windows(x: Column, i: Column) -> Column:
                after = F.coalesce(F.get(places, i + 1)["first"], F.size(hashes) - min_words + 1)
                return (after - x["first"]).cast("int")

            def span(x: Column, i: Column) -> Column:
                held = F.slice(hashes, x["first"] + 1, windows(x, i) + min_words - 1)
                return F.xxhash64(held, x["word"] - x["first"])

            def mark(x: Column, i: Column) -> Column:
                words = F.xxhash64(F.slice(hashes, x["word"] + 1, gram))
                return F.struct(
                    x["first"].alias("at"), windows(x, i).alias("windows"), words.alias("print"), span(x, i).alias("span")
                )

            return F.transform(places, mark)

        return F.when(F.size(hashes) >= min_words, bound(_fingerprints(hashes, min_words, gram), described))

    # The outer form, as Spark computes the argument of the inner one twice, to filter by it.
    marks = keyed.select("doc_id", "text_key", F.inline_outer(bound(_word_hashes(F.col("text")), spans))).filter(
        "at is not null"
    )
    place = F.struct("doc_id", "text_key", "at")

    def apart_from(origin: str) -> Column:
        same_text = F.col("doc_id").eqNullSafe(F.col(f"{origin}.doc_id")) & (F.col("text_key") == F.col(f"{origin}.text_key"))
        return ~same_text | (F.col("at") - F.col(f"{origin}.at") >= min_words)

    same_print, same_span = Window.partitionBy("print"), Window.partitionBy("span")
    shared = stored(
        marks.select(
            "*",
            F.count("*").over(same_print).alias("n"),
            F.min(place).over(same_print).alias("origin"),
            (F.min("span").over(same_print) != F.max("span").over(same_print)).alias("mixed"),
        )
        .filter("n > 1")
        .select("doc_id", "text_key", "at", "windows", "span", "mixed", apart_from("origin").alias("apart"))
        .filter("mixed or apart or at = 0")
    )
    interval = F.struct(F.col("at").alias("a"), (F.col("at") + F.col("windows") - 1).alias("b"))
    whole = shared.filter("not mixed and apart").select("doc_id", "text_key", interval.alias("run"))

    mixed = shared.filter("mixed").select(
        "doc_id", "text_key", "at", "windows", "span", F.min(place).over(same_span).alias("origin")
    )
    # The single windows of each different span, taken from its first place.
    asked = mixed.filter(place.eqNullSafe(F.col("origin"))).groupBy(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")
    ).agg(F.collect_set(F.struct("span", "at", "windows")).alias("spans"))
    same_row = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))

    def contents(hashes: Column) -> Column:
        def single(x: Column) -> Column:
            def window(step: Column) -> Column:
                held = F.slice(hashes, x["at"] + step + 1, min_words)
                return F.struct(x["span"].alias("span"), (x["at"] + step).alias("at"), step.alias("step"), F.xxhash64(held).alias("content"))

            return F.transform(F.sequence(F.lit(0), x["windows"] - 1), window)

        return F.flatten(F.transform("spans", single))

    compared = keyed.join(asked, same_row).select(
        "doc_id", "text_key", F.inline_outer(bound(_word_hashes(F.col("text")), contents))
    )
    known = (
        compared.select("span", "step", place.alias("own"), F.min(place).over(Window.partitionBy("content")).alias("first"))
        .filter(~F.col("own").eqNullSafe(F.col("first")))
        .groupBy("span")
        .agg(F.collect_set(F.struct("step", "first")).alias("known"))
    )

    # Near its span's first place a window goes only if it stands somewhere else before.
    def elsewhere(x: Column) -> Column:
        same = F.col("doc_id").eqNullSafe(x["first"]["doc_id"]) & (F.col("text_key") == x["first"]["text_key"])
        return ~same | (F.col("at") + x["step"] - x["first"]["at"] >= min_words)

    def one(x: Column) -> Column:
        return F.struct((F.col("at") + x["step"]).alias("a"), (F.col("at") + x["step"]).alias("b"))

    runs = F.when(apart_from("origin"), F.array(interval)).otherwise(F.transform(F.filter("known", elsewhere), one))
    ends = mixed.join(known, "span", "left").select("doc_id", "text_key", F.explode(runs).alias("run"))

    # Every text of min_words words or more has one span that begins with its first word.
    long_texts = shared.filter("at = 0").select("doc_id", "text_key")
    texts = long_texts.groupBy("text_key").agg(
        F.min(F.struct("doc_id")).alias("first"), F.max(F.struct("doc_id")).alias("last")
    ).filter("first != last")
    copies = long_texts.join(texts, "text_key").filter(
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    ).select("doc_id", "text_key", F.lit(True).alias("copy"))

    gone = whole.unionByName(ends).unionByName(copies, allowMissingColumns=True).groupBy(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")
    ).agg(F.collect_set("run").alias("runs"), F.max("copy").alias("copy"))
    # A span has fewer windows than words in one, so its first and last window cover it.
    starts = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.array(r["a"], r["b"]))))
    untouched = F.struct(F.col("text").alias("text"), F.array().cast("array<int>").alias("removed"))
    left = (
        F.when(F.col("key").isNull(), untouched)
        .when(F.col("copy"), _without_lines(F.col("text")))
        .otherwise(_without_words(F.col("text"), starts, min_words))
    )
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return keyed.join(gone, same_row, "left").select(
        "doc_id", n_lines.alias("n_lines"), F.explode(F.array(left)).alias("left")
    ).select("doc_id", "left.text", "n_lines", "left.removed")
