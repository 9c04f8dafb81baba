"""Mixing sources to target weights by temperature, as budgeted block permutations.

Each source's share of all words is raised to one exponent below 1, which lifts small sources. The
exponent is bisected so that the weights reach a wanted entropy and no source is repeated too often.
Every source is then read in passes: its documents lie in blocks, each pass has the blocks in an
order of its own, and the last pass ends where the source's word budget does. Only DataFrame
functions are used.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.settings import materialize

#: Exponents tried in one pass over the sources; each pass does the work of five halvings.
TRIED = 32


def source_weights(sizes: DataFrame, entropy: float, max_repeats: float, budget: float = 1.0, passes: int = 5) -> DataFrame:
    """source, n_words and weight, from each source's n_words; sources without words have weight 0.

    entropy: wanted entropy of the weights, as a share of the largest possible. max_repeats: times that
    a source may be read at most, with budget times all words to read. Of the exponents between 0 and
    1 the largest that reaches the entropy is taken, or a larger one if the repeats call for it.
    """
    real = sizes.where("n_words > 0")
    total, kinds = real.agg(F.sum("n_words"), F.count("*")).first()
    if not kinds:
        return sizes.withColumn("weight", F.lit(0.0))
    share = F.col("n_words") / F.lit(float(total))

    def measured(exponents: list[float]) -> list[tuple[float, float, float]]:
        """Exponent, entropy share and most repeats."""
        raised = real.select(share.alias("p"), F.explode(F.array(*map(F.lit, exponents))).alias("x")).withColumn("w", F.pow("p", "x"))
        found = raised.groupBy("x").agg(F.sum("w").alias("z"), F.sum(F.col("w") * F.log("w")).alias("s"), F.max(F.col("w") / F.col("p")).alias("r"))
        return sorted((r.x, 1.0 if kinds == 1 else (log(r.z) - r.s / r.z) / log(kinds), budget * r.r / r.z) for r in found.collect())

    def bisect(flat_enough) -> float:
        """Largest exponent for which flat_enough holds, as it does up to some exponent only."""
        low, high = 0.0, 1.0
        for _ in range(passes):
            step = (high - low) / TRIED
            good = [m[0] for m in measured([low + step * i for i in range(TRIED + 1)]) if flat_enough(m)]
            if not good or good[-1] >= high:
                return high if good else low
            low, high = good[-1], good[-1] + step
        return low

    exponent = max(bisect(lambda m: m[1] >= entropy), bisect(lambda m: m[2] > max_repeats))
    raised = F.when(F.col("n_words") > 0, F.pow(share, F.lit(exponent))).otherwise(0.0)
    z = real.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
    return sizes.withColumn("weight", raised / F.lit(z))


def mix_sources(docs: DataFrame, entropy: float = 0.95, max_repeats: float = 4.0, budget: float = 1.0, blocks: int = 256,
                seed: int = 42, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows to train on: docs' columns, and mix_pass and mix_place to read them by.

    A document comes once for each pass that holds its block, and not at all if its source's budget
    ends before. mix_pass counts from 1; mix_place is its block's place in that pass's permutation.
    budget: words to read, as a multiple of all words. A source's words meet its weight to within half
    a block. A null source is one of its own. Documents without words go with their block. Equal rows
    share a block. Columns of docs with the two names are replaced.
    """
    key = F.struct(F.col(source).cast("string").alias("source"))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id).cast("string")), F.lit(blocks))
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")
    held = materialize(docs.select(key.alias("s"), block.alias("block"), words.alias("n"))
                       .groupBy("s", "block").agg(F.sum("n").alias("n_words")))
    sizes = materialize(held.groupBy("s").agg(F.sum("n_words").alias("n_words")))
    all_words = sizes.agg(F.sum("n_words")).first()[0] or 0
    weights = source_weights(sizes, entropy, max_repeats, budget).select(
        "s", F.when(F.col("n_words") > 0, F.col("weight") * F.lit(float(budget * all_words)) / F.col("n_words")).otherwise(1.0).alias("reads"),
        F.col("n_words").alias("source_words"))
    passes = weights.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil("reads")).cast("int"))).alias("mix_pass"))
    order = Window.partitionBy("s", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "mix_pass", "block"), "block")
    plan = held.alias("h").join(passes.alias("p"), F.expr("h.s <=> p.s")).select("h.*", "reads", "source_words", "mix_pass")
    plan = (plan.withColumn("mix_place", F.row_number().over(order)).withColumn("before", F.sum("n_words").over(order) - F.col("n_words"))
            .where((F.col("before") + F.col("n_words") / 2 <= (F.col("reads") - F.col("mix_pass") + 1) * F.col("source_words"))
                   & ((F.col("n_words") > 0) | (F.col("mix_pass") == 1)))
            .groupBy("s", "block").agg(F.collect_list(F.struct("mix_pass", "mix_place")).alias("reads")))
    plan = materialize(plan.select(F.struct("s", "block").alias("plan_key"), "reads"))
    names = [c for c in docs.columns if c not in ("mix_pass", "mix_place")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.struct(key.alias("s"), block.alias("block")).alias("row_key"))
    return (rows.join(plan, F.expr("row_key <=> plan_key")).select("row", F.explode("reads").alias("read"))
            .select(*(F.col(f"row.`{c}`").alias(c) for c in names), "read.mix_pass", "read.mix_place"))
