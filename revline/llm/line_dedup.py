"""Removal of lines that recur across documents, with a tree of log templates.

The tree has a fixed depth: lines part by their number of words and by their leading words, with every
number read as 0, and so end in leaves of lines that look alike. In each leaf the word that most
lines have at a place is kept and a place without such a word becomes a variable field; lines that
agree with this template closely enough are counted as one. The others part into smaller groups with
templates of their own, so a leaf holds any number of them. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.settings import materialize


#: White space of any script, and what tells that an ASCII line has other than single plain spaces.
_SPACE = r"[\s\x85\p{Z}]"
_ODD_SPACES = ("  ", "\t", "\r", "\f", "\v")


def _lines(docs: DataFrame, depth: int, min_words: int) -> DataFrame:
    """Every line but blank ones: its document's id and text hash, its place, and hashes of line and leaf.

    Lines of fewer than min_words words, or with numbers in most of them, have no leaf and keep their numbers.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.col("line")
    odd = F.octet_length("line") > F.length("line")
    for space in _ODD_SPACES:
        odd |= F.contains("line", F.lit(space))
    spaced = F.trim(F.when(odd, F.regexp_replace(line, _SPACE + "+", " ")).otherwise(line))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    # each match runs to the end of a word, so it is the number of words with a digit
    numbered = F.when(line.rlike("[0-9]"), F.regexp_count("line", F.lit("[0-9][^ ]*"))).otherwise(0)
    masked = F.when(F.col("general") & (F.col("numbered") > 0), F.regexp_replace("line", "[0-9]+", "0")).otherwise(line)
    return (split.withColumn("line", spaced).where("line <> ''").withColumn("n_words", spaces + 1).withColumn("numbered", numbered)
            .withColumn("general", (F.col("n_words") >= min_words) & (F.col("numbered") * 2 <= F.col("n_words")))
            .withColumn("line", masked)
            .withColumn("line_key", F.xxhash64("line"))
            .withColumn("leaf", F.when(F.col("general"), F.xxhash64("n_words", F.substring_index("line", " ", depth)))))


def line_templates(lines: DataFrame, similarity: float, min_docs: int) -> DataFrame:
    """line_key and template of every line that shares a generalised template with others.

    lines: leaf, line_key and line, stored, as the lines of the leaves in question are read again.
    Only leaves with at least min_docs lines of more than one wording are looked into. Each wording
    counts once for the template, however often it is copied. Lines that don't fit their group's
    template part by the most frequent word that only some of the group have, until every line fits
    or no group that it could be in has min_docs lines. Each turn makes every group smaller.
    """
    wordings = lines.where("leaf is not null").groupBy("leaf", "line_key").agg(F.count("*").alias("n"))
    varied = materialize(wordings.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
                         .where((F.col("kinds") > 1) & (F.col("n") >= min_docs)).select("leaf"))
    left = materialize(lines.join(varied, "leaf", "left_semi").groupBy(F.col("leaf").alias("group"), "line_key")
                       .agg(F.count("*").alias("n"), F.min("line").alias("line")))
    found = left.select("line_key", F.col("group").alias("template")).where("false")
    turn = 0
    while not left.isEmpty():
        judged = materialize(_judge(left, similarity, min_docs))
        # A template needs several wordings that fit it; else the group parts as if none did.
        settled = materialize(judged.where("fits").groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
                              .where((F.col("kinds") > 1) & (F.col("n") >= min_docs)).select("group", F.lit(True).alias("settled")))
        judged = judged.join(settled, "group", "left")
        found = found.union(judged.where("settled and fits").select("line_key", F.xxhash64("group", F.lit(turn))))
        left = materialize(judged.where("(settled and not fits) or (settled is null and part is not null)").select(
            F.when(F.col("settled"), F.col("group")).otherwise(F.xxhash64("group", "part.at", "part.word")).alias("group"),
            "line_key", "n", "line"))
        turn += 1
    return found


def _judge(lines: DataFrame, similarity: float, min_docs: int) -> DataFrame:
    """Lines of groups with min_docs lines: whether each fits the group's template, and the word it would part by.

    All lines of a group begin with the same word, so the most frequent word tells the group's size.
    """
    words = (lines.select("group", "line_key", "n", F.posexplode(F.split("line", " ")).alias("at", "word"))
             .withColumn("word", F.xxhash64("word")))
    shared = words.groupBy("group", "at", "word").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).where("kinds > 1")
    met = (words.drop("n").join(shared, ["group", "at", "word"]).groupBy("group", "line_key")
           .agg(F.collect_list(F.struct("kinds", "n", "at", "word")).alias("met"))
           .withColumn("all", F.array_max("met")).where(F.col("all.n") >= min_docs))
    same = F.size(F.filter("met", lambda w: w["kinds"] * 2 > F.col("all.kinds")))
    part = F.array_max(F.filter("met", lambda w: (w["kinds"] < F.col("all.kinds")) & (w["n"] >= min_docs)))
    size = F.size(F.split("line", " "))
    return (lines.join(met.select("group", "line_key", same.alias("same"), part.alias("part")), ["group", "line_key"])
            .withColumn("fits", F.col("same") >= F.least(similarity * size, size - F.lit(1.0))).drop("same"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 5, min_words: int = 3, depth: int = 3, similarity: float = 0.8,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of docs, with recurring lines cut from the text.

    A line recurs when its template stands in at least min_docs documents. It stays in the one with
    the smallest doc_id, so that of a document copied many times one copy keeps its text. Lines of
    fewer than min_words words, such as any in a script without spaces, and rows of numbers recur only word for word.
    Blank lines always stay. Words stand between white space of any kind and length. similarity: share of a line's words that
    must agree with a template; one word may always differ. Null texts stay null; a text may become empty, its row stays. Equal
    rows with one id are one document; rows without an id count as documents, and keep a recurring
    line only if no row with an id has it.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    lines = materialize(_lines(narrow, depth, min_words).select(
        "doc_id", "text_key", "place", "line_key", "leaf", F.when(F.col("general"), F.col("line")).alias("line")))
    templates = line_templates(lines, similarity, min_docs)
    placed = materialize(lines.join(templates, "line_key", "left").select(
        "doc_id", "text_key", "place", F.coalesce("template", "line_key").alias("template")))
    recurring = materialize(
        placed.groupBy("template", "doc_id", "text_key").agg(F.lit(1).alias("one"))
        .groupBy("template").agg(F.count("*").alias("docs"), F.min("doc_id").alias("keeper")).where(F.col("docs") >= min_docs))
    cut = materialize(placed.join(recurring, "template").where("not (doc_id <=> keeper)")
                      .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
                      .select(F.struct("doc_id", "text_key").alias("cut_key"), "places"))
    row = F.struct(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), row.alias("row_key"))
    left = F.filter(F.split(F.col(f"row.`{text}`"), "\n"), lambda line, place: ~F.array_contains("places", place))
    shorter = F.when(F.col("places").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join(left, "\n"))
    # the cuts grow with the texts, so they are never sent whole to every task
    return whole.join(cut.hint("merge"), F.expr("row_key <=> cut_key"), "left").select(
        *((shorter if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
