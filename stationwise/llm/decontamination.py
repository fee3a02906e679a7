"""Documents that hold passages of benchmark items.

Winnowing: of every few neighbouring runs of words, a text keeps only the one
with the smallest hash.  Two texts that share a span as long as a window of a
benchmark item keep the same run from it, so joining what documents and items
keep finds every document that can hold a window.  Hits are then extended: in
those documents every window of the items is looked for, word by word.  Items
shorter than a window are looked for in all documents.

All of it is DataFrame functions on arrays of words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.session import bounded_broadcast, materialize

from .rows import keyed

WINDOW_WORDS = 13
# Words in a run whose hash is kept.
RUN_WORDS = 6
# A document is contaminated when items cover one word in so many.
CLEAN_WORDS = 20

# ASCII punctuation, spaces and controls part words; all else makes them.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words, ASCII letters in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    translated = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)
    return F.transform(F.array_remove(F.split(lowered, SEPARATORS), ""), lambda w: F.xxhash64(w))


def join_neighbours(df: DataFrame, left: str, right: str, step: int, out: str, choose: Callable[[Column, Column], Column]) -> DataFrame:
    """``out[i] = choose(left[i], right[i + step])`` where both exist."""
    size = F.greatest(F.size(right) - step, F.lit(0))
    return df.withColumn(out, F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(step + 1), size), choose))


def combine_runs(df: DataFrame, column: str, length: int, out: str, choose: Callable[[Column, Column], Column]) -> DataFrame:
    """``choose`` over each ``length`` neighbours, put together from runs of
    1, 2, 4 and so on."""
    power, done, kept = 1, 0, None
    run = df.withColumn("run1", F.col(column))
    while True:
        if length & power:
            if kept is None:
                run = run.withColumn(out, F.col(f"run{power}"))
            else:
                run = join_neighbours(run, f"run{power}", kept, power, out, choose)
            kept, done = out, done + power
        if done == length:
            return run.drop(*[c for c in run.columns if c.startswith("run")])
        run = join_neighbours(run, f"run{power}", f"run{power}", power, f"run{2 * power}", choose)
        power *= 2


def run_hashes(df: DataFrame, length: int, out: str) -> DataFrame:
    return combine_runs(df, "words", length, out, lambda a, b: F.xxhash64(a, b))


def winnow(df: DataFrame, span: int) -> DataFrame:
    """Add ``prints``: any two texts that share ``span`` words share one."""
    length = min(RUN_WORDS, span)
    df = combine_runs(run_hashes(df, length, "hashes"), "hashes", span - length + 1, "prints", lambda a, b: F.least(a, b))
    return df.withColumn("prints", F.array_distinct("prints")).drop("hashes")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``row_key, id, n_words, n_hit, item_ids, contaminated`` for each row.

    A window is ``window`` neighbouring words of an item, or all words of a
    shorter item.  ``n_hit`` counts the document's words inside any place where
    a window occurs; ``item_ids`` are the items with such windows, as sorted
    strings.  Null texts and texts without words hold and match nothing.
    """
    tests = items.select(items[item_id_col].cast("string").alias("item_id"), word_hashes(items[item_text_col]).alias("words"))
    tests = materialize(tests.withColumn("length", F.least(F.size("words"), F.lit(window))).where("length > 0"), "items")
    lengths = [r["length"] for r in tests.select("length").distinct().collect()]  # at most as many as a window has words

    rows = keyed(docs, id_col, text_col)
    texts = winnow(rows.select("row_key", "id", word_hashes(F.col("text")).alias("words")), window)
    texts = materialize(texts.select("row_key", "id", F.size("words").alias("n_words"), "prints"), "prints")
    # Arrays are written before they are exploded: Spark checks that they are
    # not empty, and would work them out anew for that.
    wanted = materialize(winnow(tests.where(F.col("length") == window), window).select("prints"), "item-prints")
    wanted = bounded_broadcast(wanted.select(F.explode("prints").alias("print")).distinct())
    suspects = texts.select("row_key", F.explode("prints").alias("print")).join(wanted, "print", "left_semi").select("row_key").distinct()
    suspects = rows.join(materialize(suspects, "suspects"), "row_key", "left_semi")

    found, windows = None, None
    for length in lengths:
        of_items = materialize(run_hashes(tests.where(F.col("length") == length), length, "windows").select("item_id", "windows"), "item-windows")
        of_items = of_items.select("item_id", F.lit(length).alias("length"), F.explode("windows").alias("window")).distinct()
        # Few texts share a long passage, so fingerprints pick them.  Short items
        # have too few words for that and are looked up in every text; an outer
        # explode makes no check, hence nothing is written for them.
        searched = suspects if length == window else rows
        places = run_hashes(searched.select("row_key", word_hashes(F.col("text")).alias("words")), length, "windows")
        places = places.select("row_key", F.posexplode_outer("windows").alias("start", "window"))
        hits = places.join(bounded_broadcast(of_items.select("window", "length").distinct()), "window")
        found = hits if found is None else found.unionByName(hits)
        windows = of_items if windows is None else windows.unionByName(of_items)
    if found is None:
        found = texts.select("row_key", F.lit(0).alias("start"), F.lit(1).alias("length"), F.lit(0).cast("long").alias("window")).limit(0)
        windows = found.select(F.lit("").alias("item_id"), "length", "window")
    found = materialize(found.select("row_key", "start", "length", "window"), "places")
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    hits = found.groupBy("row_key").agg(F.collect_set(F.struct("start", "length")).alias("places"))
    # Items come in once for each window that a document has, not for each place.
    named = found.select("row_key", "length", "window").distinct().join(windows, ["length", "window"])
    named = named.groupBy("row_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    hits = hits.select("row_key", F.size(F.array_distinct(covered)).alias("n_hit")).join(named, "row_key")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return texts.join(hits, "row_key", "left").select(
        "row_key",
        "id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (CLEAN_WORDS * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
