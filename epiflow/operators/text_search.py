"""Many substring searches at once, through an index of three-letter pieces.

A text can only occur where each of its pieces occurs.  Every search waits at its
rarest piece, so a row meets only searches that share that piece with it, and each
meeting is verified.  Letter case is ignored; % and _ in a search are wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3
BROADCAST_CHARACTERS = 5_000_000  # of all searches together; they have about as many pieces


def _pieces(text: Column, size: int) -> Column:
    """All runs of ``size`` characters; none if the text is shorter."""
    places = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.transform(places, lambda i: F.substring(text, i, F.lit(size)))).otherwise(
        F.array().cast("array<string>"))


def _search_pieces(search: Column) -> Column:
    """Pieces that every match contains; shorter ones where no run between wildcards has three letters."""
    runs = F.split(search, "[%_]")
    return F.flatten(F.transform(runs, lambda run: F.when(F.length(run) < PIECE, F.array(run)).otherwise(_pieces(run, PIECE))))


def _row_pieces(text: Column) -> Column:
    """Pieces of all sizes that searches can wait at; '' is for searches of wildcards only."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *[_pieces(text, size) for size in range(1, PIECE + 1)]))


def search_all(rows: DataFrame, text: str, searches: DataFrame, search: str) -> DataFrame:
    """Every pair of a search and a row whose ``text`` contains it, once each: the row's columns and ``search``.

    Null searches and null texts match nothing.  The searches are kept in the checkpoint folder and
    measured first: short lists go to the rows, so no row is shuffled; long ones meet them in a merge join."""
    from epiflow.sources import shared_dir
    shared_dir(rows.sparkSession)
    searches = searches.select(search).where(F.col(search).isNotNull()).distinct().checkpoint()
    is_short = (searches.agg(F.sum(F.length(search))).first()[0] or 0) <= BROADCAST_CHARACTERS

    def beside_rows(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if is_short else df.hint("merge")

    low = F.lower(F.col(text))
    wanted = searches.select(search, F.explode(F.array_distinct(_search_pieces(F.lower(search)))).alias("_piece"))
    seen = rows.where(F.col(text).isNotNull())
    counts = (seen.select(F.explode(_row_pieces(low)).alias("_piece"))
              .join(beside_rows(wanted.select("_piece").distinct()), "_piece", "left_semi").groupBy("_piece").agg(F.count("*").alias("_rows")))
    # a piece that no row has rules its search out
    rarest = (wanted.join(counts, "_piece", "left").groupBy(search)
              .agg(F.min(F.struct(F.coalesce("_rows", F.lit(0)).alias("_rows"), "_piece")).alias("_rarest"))
              .where("_rarest._rows > 0").select(search, F.col("_rarest._piece").alias("_piece")))
    pattern = F.concat(F.lit("%"), F.replace(F.col(search), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return (seen.withColumn("_piece", F.explode(_row_pieces(low))).join(beside_rows(rarest), "_piece")
            .where(F.ilike(F.col(text), pattern)).drop("_piece"))
