"""Repeated lines across documents by a deletion-neighbourhood join; built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.storage import stored

#: Lines with fewer words must be equal; longer ones may differ by one word put in, left out or changed.
LEAST_WORDS_TO_DIFFER = 5


def _split_lines(text: str | Column) -> Column:
    """The lines of a text, with blanks for all other white space between words."""
    text = F.col(text) if isinstance(text, str) else text
    for space in "\t\r\f\v":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, "\n")


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _first_key(words: Column, size: Column) -> Column:
    return F.xxhash64(F.lit(0), F.slice(words, F.lit(1), size))


def _last_key(words: Column, size: Column) -> Column:
    return F.xxhash64(F.lit(1), F.slice(words, F.size(words) - size + 1, size))


def _with_keys(lines: DataFrame) -> DataFrame:
    """Add hashes of the line and of its first and last half, in both ways to round a half.

    Two lines one word edit apart agree on the half that the edit is not in: for lines of one length rounded
    down (``first``, ``last``), else this of the shorter line and the smaller of the longer (``first_less``, ``last_less``).
    """
    half, less = F.floor(F.size("words") / 2).cast("int"), F.floor((F.size("words") - 1) / 2).cast("int")
    words, odd = F.col("words"), half == less
    keyed = lines.withColumns({"first": _first_key(words, half), "last": _last_key(words, half)})
    return keyed.withColumns(
        {
            "first_less": F.when(odd, F.col("first")).otherwise(_first_key(words, less)),
            "last_less": F.when(odd, F.col("last")).otherwise(_last_key(words, less)),
            "line_key": F.xxhash64(F.size("words"), "first", "last", F.when(odd, F.get("words", half))),
        }
    )


HALVES = ("first", "last", "first_less", "last_less")


def _without(words: Column, i: Column) -> Column:
    """The words but the one at index ``i``."""
    return F.concat(F.slice(words, F.lit(1), i), F.slice(words, i + 2, F.size(words)))


#: What a variant stands for: a line with one word left out, to meet lines of its own length; a whole line; and a
#: line with one word left out, to meet whole ones.
CHANGED, WHOLE, LONGER = range(3)


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, even where later functions use them for every word.

    Spark would otherwise put their expressions into those functions; it doesn't do so across an explode.
    """
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))).alias("_made")
    return df.select("*", made).select(*df.columns, *[f"_made.{name}" for name in columns])


def _xor(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))


def _variants(lines: DataFrame) -> DataFrame:
    """``key`` and ``role`` of each line's variants, with ``at`` and ``line_key``.

    A variant leaves out one word of the half that may differ, and its key holds the other half's. Lines of one
    length share a key if only the word at that place differs; a longer line shares that of the line that it becomes
    without the word. Only halves that another line has too (``shared``) give variants.

    Words are hashed with their places, and a run's hash is the exclusive or of its words'. So leaving out a word
    takes one step, not another reading of the line; where the words behind it move up, the hashes of those before
    it come from sums over blocks.
    """
    n = F.size("words")
    half, less = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    hashed = _once(
        lines,
        here=F.transform("words", lambda w, i: F.xxhash64(i, w)),
        moved=F.transform("words", lambda w, i: F.xxhash64(i - 1, w)),
    )
    rests = [("first", half, n - half, CHANGED), ("last", F.lit(0), n - half, CHANGED), ("first_less", less, n - less, LONGER), ("last_less", F.lit(0), n - less, LONGER)]
    parts = [
        F.when(
            F.array_contains("shared", F.col(name)),
            F.struct(
                F.col(name).alias("other_half"),
                F.lit(role).alias("role"),
                begin.alias("begin"),
                F.slice("here", begin + 1, size).alias("here"),
                F.slice("moved", begin + 1, size).alias("moved"),
            ),
        )
        for name, begin, size, role in rests
    ]
    halves = hashed.select("at", "line_key", F.explode(F.array_compact(F.array(*parts))).alias("p")).select("at", "line_key", "p.*")
    size = F.size("here")
    halves = _once(
        halves,
        all_here=_xor(F.col("here")),
        all_moved=_xor(F.col("moved")),
        step=F.ceil(F.cbrt(size)).cast("int"),
        change=F.zip_with("here", "moved", lambda a, b: a.bitwiseXOR(b)),
    )
    block = F.sequence(F.lit(0), F.floor((size - 1) / F.col("step")).cast("int"))
    halves = _once(halves, blocks=F.transform(block, lambda k: _xor(F.slice("change", k * F.col("step") + 1, F.col("step")))))
    halves = _once(halves, before=F.transform(block, lambda k: _xor(F.slice("blocks", F.lit(1), k))))

    def key(place: Column, rest: Column) -> Column:
        return F.xxhash64("other_half", place, rest)

    def without(moved: Column, i: Column) -> Column:
        """The hash of the words without the one at ``i``, those behind it moved up."""
        at = F.floor(i / F.col("step")).cast("int")
        ahead = F.get("before", at).bitwiseXOR(_xor(F.slice("change", at * F.col("step") + 1, i - at * F.col("step"))))
        return ahead.bitwiseXOR(F.col("all_moved")).bitwiseXOR(moved)

    changed = F.transform("here", lambda h, i: F.struct(key(F.col("begin") + i, F.col("all_here").bitwiseXOR(h)).alias("key"), F.lit(CHANGED).alias("role")))
    whole = F.array(F.struct(key(F.lit(-1), F.col("all_here")).alias("key"), F.lit(WHOLE).alias("role")))
    longer = F.transform("moved", lambda m, i: F.struct(key(F.lit(-1), without(m, i)).alias("key"), F.lit(LONGER).alias("role")))
    variants = F.when(F.col("role") == CHANGED, F.concat(changed, whole)).otherwise(longer)
    return halves.select("at", "line_key", F.explode(variants).alias("v")).select("at", "line_key", "v.*")


def _near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Keys of distinct lines that are one word edit away from an earlier line."""
    halves = firsts.where(F.col("n_words") >= LEAST_WORDS_TO_DIFFER).select("line_key", "at", F.explode(F.array_distinct(F.array(*HALVES))).alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    wanted = halves.join(shared, "half", "left_semi").groupBy("line_key", "at").agg(F.collect_list("half").alias("shared"))
    where = wanted.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.line", "shared")).alias("wanted"))
    # Only the documents' own lines are gathered here, each from the text it stands in.
    texts = (
        docs.join(where, "doc_id")
        .select("doc_id", _split_lines("text").alias("lines"), F.explode("wanted").alias("w"))
        .select(F.struct("doc_id", "w.line").alias("at"), "w.shared", _words(F.get("lines", F.col("w.line"))).alias("words"))
    )
    suspects = stored(_with_keys(texts), "line_suspects")
    variants = _variants(suspects)
    # Lines with an equal variant meet the earliest of them only, so a common variant stays linear.
    earliest = variants.groupBy("key").agg(
        F.min(F.when(F.col("role") != LONGER, F.col("at"))).alias("same"),
        F.min(F.when(F.col("role") == LONGER, F.col("at"))).alias("longer"),
        F.count("*").alias("n"),
    )
    met = (
        variants.join(earliest.where("n > 1"), "key")
        .withColumn("other", F.when(F.col("role") == WHOLE, F.col("longer")).otherwise(F.col("same")))
        .where("other < at")
        .groupBy("line_key", "at")
        .agg(F.min("other").alias("other"))
    )
    other = suspects.select(F.col("at").alias("other"), F.col("words").alias("other_words"))
    a, b = F.col("words"), F.col("other_words")
    longer, shorter = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    changed = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: ~same))
    first_change = F.coalesce(F.array_position(F.zip_with(longer, shorter, lambda x, y: x.eqNullSafe(y)), False), F.lit(0)) - 1
    one_edit = F.when(F.size(a) == F.size(b), changed <= 1).otherwise(
        (F.size(longer) - F.size(shorter) == 1) & (_without(longer, first_change.cast("int")) == shorter)
    )
    return met.join(suspects.select("line_key", "words"), "line_key").join(other, "other").where(one_edit).select("line_key").distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every line that repeats an earlier one, in the same or another document.

    ``docs`` needs ``doc_id`` (unique) and ``text``. Lines are compared by their words; from
    LEAST_WORDS_TO_DIFFER words on, one word may be put in, left out or changed. Earlier means a smaller
    ``doc_id``, then a smaller line number; the earliest stays. Blank lines stay where they are. Returns all
    columns with the new ``text``, plus ``lines_removed``; a document may end up with an empty text.
    Null texts stay null. An empty table gives an empty result.
    """
    plain = docs.select("doc_id", "text")
    every = plain.select("doc_id", F.posexplode(_split_lines("text")).alias("line", "content"))
    words = every.select(F.struct("doc_id", "line").alias("at"), _words(F.col("content")).alias("words")).where(F.size("words") > 0)
    lines = stored(_with_keys(words).select("at", "line_key", F.size("words").alias("n_words"), *HALVES), "lines")
    firsts = stored(
        lines.groupBy("line_key", "n_words", *HALVES).agg(F.min("at").alias("at"), F.count("*").alias("copies")), "distinct_lines"
    )
    near = stored(_near_repeats(plain, firsts), "near_lines")
    repeated = firsts.join(near.withColumn("near", F.lit(True)), "line_key", "left").where("copies > 1 or near")
    removed = (
        lines.select("at", "line_key")
        .join(repeated.select("line_key", F.col("at").alias("first_at"), "near"), "line_key")
        .where(F.col("near").isNotNull() | (F.col("at") != F.col("first_at")))
        .groupBy("at.doc_id")
        .agg(F.collect_list("at.line").alias("_lines"))
        .withColumnRenamed("doc_id", "_of")
    )
    split = F.split("text", "\n")
    gone = removed["_lines"]
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    text = F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n"))
    return docs.join(removed, docs["doc_id"] == removed["_of"], "left").select(
        *(text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "lines_removed"), F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    return without_repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
