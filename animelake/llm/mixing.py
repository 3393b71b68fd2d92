"""Mixing sources to target weights by entropy balancing.

Each source has a target of words.  Among all document rates that meet it, the
rates chosen depart least from one copy each, measured by relative entropy, and
stay within ``cap`` copies.  The solution is an exponential tilt: a document of
``x`` words has rate ``min(cap, exp(lambda * x))`` with one multiplier for its
source, the root of that source's convex dual.  Sources share no documents, so
the dual splits into one problem for each.  Newton's method solves all of them at
once, each over its source's counts by size class (16 classes to a doubling, a
few hundred at most).  The words taken never fall as the multiplier grows, so
each step also narrows the range that holds the root.  A step that would leave
the range, as happens where most rates are at the cap, halves it instead, and so
does every third one.

Rates become whole copies from the largest size class down: each class rounds
its number of extra copies so as to make up for what larger ones missed, which
leaves a source within about its shortest documents of the target.  Which
documents of a class get the extra copy follows from a hash of the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from animelake.llm.storage import read_documents, stored
from animelake.llm.words import word_count

#: Steps towards each multiplier; most need about six, and ten halvings are among them for the rest.
STEPS = 30
#: Documents of a size class that are ranked together at most, as a rule.
RANKED_TOGETHER = 4096


def weighted_targets(sizes: DataFrame, cap: float = 3.0) -> DataFrame:
    """Targets for sources that weigh 1, 2, 3, 1, ... in order of their names, null last.

    ``sizes`` has ``source`` and ``source_size``, one row for each source.  The
    targets add up to all words.  None exceeds ``cap`` times its source: what
    is above goes to the others by weight.  That fixed point is a water level
    ``t``, the target being ``min(cap * size, t * weight)``; sources reach
    their cap in order of ``size / weight``.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", left / weights)
    full = F.col("level") * F.col("weight") >= cap * F.col("source_size")
    # The level is that of the first source that stays below its cap.
    level = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(full, cap * F.col("source_size")).otherwise(F.least(level * F.col("weight"), cap * F.col("source_size")))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def size_class(size: Column) -> Column:
    """16 classes to a doubling of the size; short sizes have a class of their own."""
    return F.floor(F.log2(F.greatest(size, F.lit(1))) * 16).cast("int")


def _total(classes: str, term: str) -> str:
    return f"aggregate({classes}, 0D, (sum, c) -> sum + {term})"


def copy_rules(sized: DataFrame, targets: DataFrame, cap: int = 3, steps: int = STEPS) -> DataFrame:
    """For each source and size class: ``copies`` of every document, and ``extra`` documents that get one more."""
    cells = sized.where("size > 0").groupBy("source", size_class(F.col("size")).alias("class")).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    mean = F.expr("words / n / sum(words * words / n) over (partition by source) * sum(words) over (partition by source)")
    by_source = cells.withColumn("x", mean).groupBy("source").agg(F.sort_array(F.collect_list(F.struct("class", "n", "words", "x")), asc=False).alias("classes"))
    by_source = by_source.join(targets.select("source", "target"), by_source.source.eqNullSafe(targets.source)).drop(targets.source)
    rate = f"least({cap}D, exp(least(l * c.x, 50D)))"
    taken = _total("classes", f"c.words * {rate}")
    by_source = by_source.withColumn("all_words", F.expr(_total("classes", "c.words"))).withColumn("least", F.expr("array_min(transform(classes, c -> c.x))"))
    # At these ends no rate is above target / all_words, and every rate is at the cap.
    low, high = "least(0D, ln(greatest(target / all_words, 1e-9D)) / least)", f"ln({cap}D) / least"
    start = f"named_struct('low', {low}, 'high', {high}, 'l', greatest({low}, least({high}, 0D)), 'best', 0D, 'miss', double('infinity'), 'ahead', 0D)"
    slope = _total("classes", f"if(l * c.x < ln({cap}D), c.words * c.x * exp(l * c.x), 0D)")
    # The words missing at the current multiplier and what a Newton step adds to it.
    at = f"transform(array(s.l), l -> transform(array(target - {taken}), m -> named_struct('l', l, 'miss', m, 'next', l + try_divide(m, {slope})))[0])[0]"
    low, high = "if(n.miss > 0, n.l, s.low)", "if(n.miss > 0, s.high, n.l)"
    better = "abs(n.miss) < s.miss"
    # Newton's step is taken from the best multiplier so far, which a halving may not be.
    ahead = f"if({better}, n.next, s.ahead)"
    following = f"if(i % 3 > 0 and {ahead} > {low} and {ahead} < {high}, {ahead}, ({low} + {high}) / 2)"
    step = f"named_struct('low', {low}, 'high', {high}, 'l', {following}, 'best', if({better}, n.l, s.best), 'miss', if({better}, abs(n.miss), s.miss), 'ahead', {ahead})"
    solved = by_source.withColumn("l", F.expr(f"aggregate(sequence(1, {steps}), {start}, (s, i) -> transform(array({at}), n -> {step})[0], s -> s.best)"))
    want = f"(c.words * if(target >= {cap}D * all_words, {cap}D, {rate}) + s.missed)"
    whole = f"cast(least({cap}, floor({rate})) as int)"
    whole = f"if(target >= {cap}D * all_words, {cap}, {whole})"
    extra = f"if({whole} >= {cap}, 0L, greatest(0L, least(c.n, cast(round(({want} - c.words * {whole}) * c.n / c.words) as long))))"
    rule = f"named_struct('class', c.class, 'n', c.n, 'copies', {whole}, 'extra', {extra})"
    start = "named_struct('missed', 0D, 'rules', cast(array() as array<struct<class:int,n:bigint,copies:int,extra:bigint>>))"
    missed = f"{want} - c.words * {whole} - c.words / c.n * {extra}"
    folded = f"aggregate(classes, {start}, (s, c) -> named_struct('missed', cast({missed} as double), 'rules', concat(s.rules, array({rule}))), s -> s.rules)"
    rules = solved.select("source", F.explode(F.expr(folded)).alias("r"))
    return rules.select("source", "r.*")


def _share(doc_id: str = "doc_id") -> Column:
    """A number from 0 to 1 that is fixed for an id."""
    return F.xxhash64(doc_id, F.lit("mix")) / F.lit(2.0**64) + 0.5


def copy_limits(sized: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules with ``limit``: documents whose number is at most that get the extra copy.

    The limit is the number of the ``extra``-th document in its class.  A class
    is cut into ranges of numbers with about ``RANKED_TOGETHER`` documents; the
    counts of the ranges tell which holds the limit, and only that is ranked.
    """
    same = ["source", "class"]
    some = rules.where("extra > 0 and extra < n").withColumn("parts", F.ceil(F.col("n") / RANKED_TOGETHER))
    drawn = sized.where("size > 0").select(F.col("source").alias("of"), size_class(F.col("size")).alias("in_class"), _share().alias("u"))
    drawn = drawn.join(some, F.col("of").eqNullSafe(F.col("source")) & (F.col("in_class") == F.col("class")))
    drawn = drawn.select(*same, "extra", "u", F.floor(F.col("u") * F.col("parts")).alias("part"))
    counts = drawn.groupBy(*same, "part").agg(F.first("extra").alias("extra"), F.count("*").alias("count"))
    upto = F.sum("count").over(Window.partitionBy(*same).orderBy("part"))
    holding = counts.withColumn("upto", upto).where("upto >= extra and upto - count < extra")
    holding = holding.select(F.col("source").alias("h_source"), F.col("class").alias("h_class"), F.col("part").alias("h_part"), (F.col("extra") - F.col("upto") + F.col("count")).alias("rank"))
    here = F.col("source").eqNullSafe(F.col("h_source")) & (F.col("class") == F.col("h_class")) & (F.col("part") == F.col("h_part"))
    ranked = drawn.join(holding, here).withColumn("at", F.row_number().over(Window.partitionBy(*same).orderBy("u")))
    limits = ranked.where("at = rank").select(F.col("source").alias("l_source"), F.col("class").alias("l_class"), F.col("u").alias("limit"))
    found = rules.join(limits, F.col("source").eqNullSafe(F.col("l_source")) & (F.col("class") == F.col("l_class")), "left")
    return found.select(*same, "copies", F.coalesce("limit", F.when(F.col("extra") == 0, -1.0).otherwise(2.0)).alias("limit"))


def _with_copies(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows that have ``source``, ``doc_id`` and ``size``, with ``copies``; texts without words get one."""
    rules = rules.select(F.col("source").alias("r_source"), F.col("class").alias("r_class"), F.col("copies").alias("r_copies"), "limit")
    here = F.col("source").eqNullSafe(F.col("r_source")) & (size_class(F.col("size")) == F.col("r_class")) & (F.col("size") > 0)
    copies = F.coalesce(F.col("r_copies") + (_share() <= F.col("limit")).cast("int"), F.lit(1))
    return rows.join(rules, here, "left").withColumn("copies", copies).drop("r_source", "r_class", "r_copies", "limit")


def mix_plan(docs: DataFrame, cap: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of all documents, targets of their sources, and the rules that give each document its copies."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    targets = stored(weighted_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), cap), "mixing")
    rules = stored(copy_rules(sized, targets, cap), "mixing")
    return sized, targets, stored(copy_limits(sized, rules), "mixing")


def mixed_sizes(docs: DataFrame, cap: int = 3) -> DataFrame:
    """What the mix takes of each row: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    Sizes are words.  A null text has size 0, a null source is a source like
    others, and rows that repeat an id get the same number of copies if they
    are alike in size and source.
    """
    sized, targets, rules = mix_plan(docs, cap)
    goals = targets.select(F.col("source").alias("t_source"), "source_size", "target")
    rows = _with_copies(sized, rules).join(goals, F.col("source").eqNullSafe(F.col("t_source")))
    return rows.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, cap: int = 3) -> DataFrame:
    """The rows of the mix: each document as often as it has copies, with the columns of ``docs``.

    The rules are one small row for each source and size class, so the texts
    themselves need no shuffle when adaptive execution can broadcast them.
    """
    rules = mix_plan(docs, cap)[2]
    kept = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    copied = _with_copies(kept, rules).where("copies > 0")
    return copied.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source weight, no document more than three times."""
    return mixed_sizes(read_documents(spark, folder)).drop("copies")
