"""Which expected station a station name in use most likely means."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.session import materialize

MAX_EDITS = 2


def plain(name: str) -> Column:
    """A name without the differences that do not count: the case of ASCII
    letters and spaces at either end."""
    return F.btrim(F.translate(name, string.ascii_uppercase, string.ascii_lowercase), F.lit(" "))


def close_pairs(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``text, name, distance`` of the pairs at most ``MAX_EDITS`` edits apart.

    A name is cut into one part more than edits are allowed, so one part at
    least is untouched in any text that close, shifted by no more than the
    edits.  Only pairs that share such a part are compared.
    """
    parts, shift = MAX_EDITS + 1, F.lit(MAX_EDITS)
    size, part = F.col("size"), F.col("part")
    start, end = (F.floor(size * p / parts).cast("int") for p in (part, part + 1))
    numbered = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    held = names.select("name", F.char_length("name").alias("size"), numbered).withColumn("letters", F.substring("name", start + 1, end - start))
    own = F.char_length("text")
    sizes = F.explode(F.sequence(F.greatest(own - shift, F.lit(0)), own + shift)).alias("size")
    asked = texts.select("text", sizes).select("*", numbered)
    places = F.explode(F.sequence(F.greatest(start - shift, F.lit(0)), start + shift)).alias("place")
    asked = asked.select("*", places).withColumn("letters", F.substring("text", F.col("place") + 1, end - start)).drop("place").distinct()
    pairs = asked.join(held, ["size", "part", "letters"]).select("text", "name").distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "name", MAX_EDITS)).where("distance >= 0")


def match_station_names(used: DataFrame, manifest: DataFrame) -> DataFrame:
    """``station, listed, match, distance``: for each name in ``used`` the
    listed stations closest to it, all ties, other than that very name.

    A name without a listed station within two edits has one row without a
    match.  How often a name is used does not matter.
    """
    listed = manifest.select("station").distinct()
    names = listed.select(F.col("station").alias("match"), plain("station").alias("name"))
    texts = used.select("station").distinct().withColumn("text", plain("station"))
    pairs = materialize(close_pairs(texts.select("text").distinct(), names.select("name").distinct()), "close-names")
    found = materialize(texts.join(pairs, "text").join(names, "name").where("station != match").select("station", "match", "distance"), "candidates")
    least = found.groupBy("station").agg(F.min("distance").alias("distance"))
    best = found.join(least, ["station", "distance"])
    known = texts.select("station").join(listed.withColumn("listed", F.lit(True)), "station", "left")
    return known.join(best, "station", "left").select("station", F.coalesce("listed", F.lit(False)).alias("listed"), "match", "distance")
