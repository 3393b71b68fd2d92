"""Conversations in reply order, rebuilt from what their messages quote.

Mail and forum messages carry copies of what they answer in lines that start
with ``>``, once for each level of quoting.  Each quoted line is hashed in a
normal form and linked to the latest earlier message of its conversation that
wrote the line itself.  The message that most lines of the outermost level lead
to is the one answered.  Quotes are then redundant and removed from the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from animelake.llm.storage import stored

_MARKS = r"^[\s>]*"


def _hash(line: Column) -> Column:
    """Equal for lines that differ only in quote marks, letter case or white space; null for blank ones."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def quote_level(line: Column) -> Column:
    """The number of ``>`` before a line's text, which spaces may separate; 0 for text of the message itself."""
    marks = F.regexp_extract(line, r"^\s*>[\s>]*", 0)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def parents(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``parent``, the turn answered, of messages whose quotes are found."""
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), _hash(F.col("line")).alias("hash")).where("hash is not null")
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    quoted = lines.withColumn("parent", source).where("level > 0 and parent is not null")
    votes = quoted.groupBy("conv_id", "turn", "level", "parent").agg(F.count("*").alias("votes"))
    return votes.groupBy("conv_id", "turn").agg(F.max_by("parent", F.struct(-F.col("level"), "votes", "parent")).alias("parent"))


def _chains(links: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of every message, doubling the distance looked back in each round.

    A message that has reached its opening message takes no part in later
    rounds, so only those of long conversations are joined often.
    """
    opens = F.col("parent").isNull()
    chains = links.select("conv_id", "turn", F.coalesce("parent", "turn").alias("root"), F.when(opens, 0).otherwise(1).cast("long").alias("depth"), opens.alias("ended"))
    chains = stored(chains, "chains")
    ended, going = chains.where("ended"), chains.where("not ended")
    while not going.isEmpty():
        above = ended.union(going).select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), "ended")
        further = going.drop("ended").join(above, ["conv_id", "root"])
        further = stored(further.select("conv_id", "turn", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "ended"), "chains")
        ended, going = ended.union(further.where("ended")), further.where("not ended")
    return ended.drop("ended")


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages without quotes and with their place among the replies.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The result has
    one row for each: ``conv_id``, ``turn``, ``role``, ``parent`` (the turn it
    answers, null for an opening message), ``root`` (the opening message above
    it), ``depth`` (replies between them) and ``text``.  Sorted by ``conv_id``,
    ``root``, ``depth`` and ``turn`` every message follows the one it answers.

    Messages without a conversation or turn are left out, as they have no place.
    A null text stays null, quotes of unknown messages are removed as well, and
    of rows that repeat a turn one is kept, the smallest by role and text.
    """
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").where("conv_id is not null and turn is not null")
    rows = rows.groupBy("conv_id", "turn").agg(F.min(F.struct("role", "text")).alias("m")).select("conv_id", "turn", "m.*")
    rows = stored(rows, "messages")
    links = stored(rows.select("conv_id", "turn").join(parents(rows), ["conv_id", "turn"], "left"), "replies")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: quote_level(line) == 0), "\n")
    placed = links.join(_chains(links), ["conv_id", "turn"])
    return rows.join(placed, ["conv_id", "turn"]).select("conv_id", "turn", "role", "parent", "root", "depth", F.btrim(own, F.lit("\n")).alias("text"))
