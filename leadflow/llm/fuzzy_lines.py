"""Removing repeated and nearly repeated lines.

Lines are normalised to lower-case words.  Similar lines have pairs of
neighbouring words in common.  A changed word spoils two pairs, so of two lines
that differ in k words each lacks at most 2k pairs of the other, and the first n
common pairs in any fixed order are among the first 2k + n of both.  Only so many
pairs are kept of every line, long words first: they are rare, so few unlike lines
meet.  Lines with n such pairs in common, which is one for a line of few words and
more for longer ones, are verified by edit similarity, and of every connected group
the first line stays.  No line is missed that differs in up to a fifth of its longer
words, however much these differ, and few that differ slightly in a third of them.
Built-in expressions only.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import free_name, stored, text_or_empty
from leadflow.llm.links import link_buckets, pairs_apart

LONG_WORD = 5  # letters
FEW_LONG = 9  # a line of fewer longer words is also found by pairs of words of any length
HASH_BITS = 55  # by which a line's pairs of equal length are ordered; the bits above hold the length
NAME_BITS = 40  # of a bucket's name; the bits below are 0, so that rows compress
FEW_EDITS = (16, 64, 256)


def least_common(n_words: Column, changed: float) -> Column:
    """How many kept pairs two lines of so many words have in common if up to a share of ``changed`` words differ."""
    return F.floor(n_words * F.lit(changed / 2)) + 1


def pair_keys(words: str, changed: float) -> Column:
    """Keys of neighbours in an array column of words, as many as lines with a share of ``changed`` words need to meet."""
    n = F.greatest(F.size(words) - 1, F.lit(0))

    def key(a: Column, b: Column) -> Column:
        length = F.least(F.length(a) + F.length(b), F.lit(255)).cast("long")
        return F.shiftrightunsigned(F.xxhash64(a, b), 64 - HASH_BITS) - length * F.lit(1 << HASH_BITS)

    keys = F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), key)
    return F.slice(F.sort_array(F.array_distinct(keys)), F.lit(1), (2 * F.ceil(F.size(words) * F.lit(changed)) + least_common(F.size(words), changed)).cast("int"))


def line_keys(lines: DataFrame, changed: float, least_words: int) -> DataFrame:
    """(bucket, line, n_chars, id, pos): every line's place, with the line as bucket, and without a place the keys by which it is found."""
    # Each step is a column of its own, so that none is computed twice.
    split = lines.where("words != ''").withColumn("every", F.split("words", " "))
    split = split.withColumn("long", F.filter("every", lambda word: F.length(word) >= LONG_WORD))
    none = F.array().cast("array<bigint>")
    keys = F.concat(pair_keys("long", changed), F.when(F.size("long") < FEW_LONG, pair_keys("every", changed)).otherwise(none))
    keys = F.transform(keys, lambda key: F.shiftleft(key, 64 - NAME_BITS))
    found = split.select("id", "pos", "line", F.length("words").alias("n_chars"), F.when(F.size("every") >= least_words, keys).otherwise(none).alias("keys"))
    rows = found.select("id", "pos", "line", "n_chars", F.posexplode(F.concat(F.array("line"), "keys")).alias("nth", "bucket"))
    place = lambda c: F.when(F.col("nth") == 0, F.col(c)).alias(c)
    return rows.select("bucket", "line", "n_chars", place("id"), place("pos"))


def most_edits(a: Column | str, b: Column | str, similarity: float) -> Column:
    """Edits that similar lines of so many characters may differ in."""
    return F.floor(F.greatest(a, b) * F.lit(1 - similarity) + 1e-9).cast("int")


def shared_keys(found: DataFrame, similarity: float) -> DataFrame:
    """The places among rows of ``line_keys``, and those keys under which another line of fitting length may stand.

    In order of length, a line that fits neither of its neighbours fits no line of the bucket.
    """
    ordered = Window.partitionBy("bucket").orderBy("n_chars", "line")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    beside = (found.withColumn("least", F.min("line").over(whole)).withColumn("most", F.max("line").over(whole))
              .withColumn("shorter", F.lag("n_chars").over(ordered)).withColumn("longer", F.lead("n_chars").over(ordered)))
    fits = lambda c: F.coalesce(F.abs(F.col(c) - F.col("n_chars")) <= most_edits(c, "n_chars", similarity), F.lit(False))
    return beside.where((F.col("pos").isNotNull()) | ((F.col("least") != F.col("most")) & (fits("shorter") | fits("longer")))).select(found.columns)


def normal_words(raw: Column | str) -> Column:
    """The lower-case words of a line, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(raw), r"[^\p{L}\p{N}]++", " "))


def text_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, pos, words, line): every line, normalised, with a hash of it."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_or_empty(text_col), "\n")).alias("pos", "raw"))
    return lines.select("id", "pos", normal_words("raw").alias("words")).withColumn("line", F.xxhash64("words"))


def first_texts(docs: DataFrame, places: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(line, words) of the ``wanted`` lines, each read at the first of its ``places`` (id, pos, line)."""
    first = places.join(wanted, "line", "left_semi").groupBy("line").agg(F.min(F.struct("id", "pos")).alias("at"))
    listed = first.groupBy(F.col("at.id").alias("doc")).agg(F.collect_list(F.struct("at.pos", "line")).alias("listed"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = texts.join(listed, F.col("id").eqNullSafe(F.col("doc"))).select(F.split(text_or_empty("text"), "\n").alias("raw"), F.explode("listed").alias("at"))
    words = read.select("at.line", normal_words(F.get("raw", F.col("at.pos"))).alias("words"))
    # Another row with the same id may have another line there.
    return words.where(F.xxhash64("words") == F.col("line")).dropDuplicates(["line"])


def dedup_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without later copies of lines, plus ``n_lines`` and ``n_removed``.

    The first line of a group is the one with the smallest document id and
    place.  Lines are alike if their edit similarity, one less the edits per
    character of the longer one, is ``similarity`` or more; lines of fewer than
    ``least_words`` words only if their words are equal.  Lines without words
    always stay.  A null text stays null.  Rows repeated with the same id
    count as one document; the null id comes first.
    """
    lines = text_lines(docs, id_col, text_col)
    # Most keys stand in one line only, or in lines of unlike lengths; those go before lines are matched.
    found = stored(shared_keys(line_keys(lines, 1 - similarity, least_words), similarity), "line-keys")
    signed = found.where("pos is not null").select("id", "pos", "line")
    members = stored(found.where("pos is null").select("bucket", F.col("line").alias("id")).distinct(), "line-members")
    edits = partial(most_edits, similarity=similarity)

    known = stored(first_texts(docs, signed, members.select(F.col("id").alias("line")).distinct(), id_col, text_col), "compared-lines")
    keys = members.groupBy(F.col("id").alias("line")).agg(F.collect_list("bucket").alias("keys"))
    long = F.array_distinct(F.regexp_extract_all("words", F.lit(rf"[^ ]{{{LONG_WORD},}}"), F.lit(0)))
    sizes = known.select("line", F.length("words").alias("n_chars"), least_common(F.size(long), 1 - similarity).alias("least"))
    lengths = stored(sizes.join(keys, "line").withColumnRenamed("line", "id"), "line-lengths")

    def rest(known: DataFrame, state: DataFrame) -> DataFrame:
        """Pairs in different parts whose lengths allow them to be similar."""
        pairs = pairs_apart(state.select("bucket", "id", "part").join(lengths.select("id", "n_chars"), "id"))
        return pairs.where(F.abs(F.col("n_chars_a") - F.col("n_chars_b")) <= edits("n_chars_a", "n_chars_b")).select("a", "b")

    def verify(known: DataFrame, pairs: DataFrame) -> DataFrame:
        length = lambda s: lengths.select(F.col("id").alias(s), F.col("n_chars").alias(f"n_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in ("keys", "least")])
        side = lambda s: known.select(F.col("line").alias(s), F.col("words").alias(f"words_{s}"))
        sized = pairs.join(length("a"), "a").join(length("b"), "b").withColumn("_edits", edits("n_a", "n_b"))
        near = sized.where(F.abs(F.col("n_a") - F.col("n_b")) <= F.col("_edits")).where(
            F.size(F.array_intersect("keys_a", "keys_b")) >= F.least("least_a", "least_b"))
        both = stored(near.select("a", "b", "_edits"), "sized-lines").join(side("a"), "a").join(side("b"), "b")
        # The time grows with the limit, and most similar lines differ in a few letters: low limits come first.
        limits = [f"_edits > {least} and levenshtein(words_a, words_b, least(_edits, {most})) >= 0" for least, most in zip((-1, *FEW_EDITS), (*FEW_EDITS, "_edits"))]
        return both.where(F.expr(" or ".join(limits)))

    _, labels = link_buckets(members, lambda wanted: known, verify, rest=rest)
    grouped = signed.select("id", "pos", F.col("line").alias("label"))
    if labels is not None:
        moved = labels.where("id != label").select(F.col("id").alias("line"), "label")
        grouped = signed.select("id", "pos", "line").join(moved, "line", "left").select("id", "pos", F.coalesce("label", "line").alias("label"))
    # Repeated rows give a line several times at one place; that is one occurrence.
    place = F.struct(F.col("id"), F.col("pos"))
    groups = (grouped.groupBy("label").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("label", "first"))
    later = grouped.join(stored(groups, "repeated-lines"), "label").where(~place.eqNullSafe(F.col("first")))
    doc, drop = free_name(docs, "doc"), free_name(docs, "drop")
    drops = stored(later.groupBy(F.col("id").alias(doc)).agg(F.collect_set("pos").alias(drop)), "dropped-lines")

    joined = docs.drop("n_lines", "n_removed").join(drops, F.col(id_col).eqNullSafe(F.col(doc)), "left")
    split = F.split(text_or_empty(text_col), "\n")
    kept = F.array_join(F.filter(split, lambda line, i: ~F.array_contains(drop, i)), "\n")
    text = F.when(F.col(drop).isNull(), F.col(text_col)).otherwise(kept)
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
                         F.size(split).alias("n_lines"), F.coalesce(F.size(drop), F.lit(0)).alias("n_removed"))
