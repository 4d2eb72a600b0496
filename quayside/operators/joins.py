"""Join shapes Spark has no single operator for: prefix match, date spine, top-1 by aggregate.

None of them uses a cross join or a nested loop over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per key, the ``keep`` values of the row with the greatest ``order`` tuple (NULL lowest).

    Written as an aggregate, not a window, so partial aggregation runs before the
    shuffle and a hot key reaches the reducer as one row per task instead of all of
    its rows.
    """
    packed = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in keep]))
    return df.groupBy(*keys).agg(packed.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def rate_codes(prices: DataFrame) -> DataFrame:
    """One row per dialling code of the rate card.

    ``phone_code`` may hold a comma list; codes are split and trimmed of spaces. A
    code listed by several markets resolves to the market with fewer codes, then
    the smaller market name. The rate card is a fixed-size lookup.
    """
    codes = prices.select(
        "*",
        F.size(F.split("phone_code", ",")).alias("n_codes"),
        F.explode(F.split("phone_code", ",")).alias("_code"),
    ).withColumn("code", F.trim(F.col("_code")))
    codes = codes.filter(F.col("code") != "")
    w = Window.partitionBy("code").orderBy("n_codes", "market")
    return codes.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank", "_code")


def match_longest_prefix(
    df: DataFrame,
    key: str,
    text_col: str,
    codes: DataFrame,
    code_col: str,
    max_code_length: int,
    payload: Sequence[str] = (),
) -> DataFrame:
    """Per ``key``, the longest code that ``text_col`` starts with, plus that code's ``payload``.

    Each text yields its leading substrings up to the longest code length, which are
    equi-joined to the broadcast code table (a fixed-size lookup, one row per code);
    the longest hit wins. Keys whose text matches no code drop. ``df`` must have one
    row per key; the result has ``key``, ``text_col``, ``payload`` and ``code_col``.
    """
    text = F.col(text_col)
    lengths = F.sequence(F.lit(1), F.least(F.length(text), F.lit(max_code_length)))
    prefixes = (
        df.select(key, text_col)
        .filter(text.isNotNull() & (F.length(text) > 0))
        .withColumn("_prefix", F.explode(F.transform(lengths, lambda n: F.substring(text, 1, n))))
    )
    lookup = codes.select(F.col(code_col).alias("_prefix"), *payload)
    hits = prefixes.join(F.broadcast(lookup), on="_prefix", how="inner").withColumn("_len", F.length("_prefix"))
    best = F.max(F.struct(F.col("_len"), F.col("_prefix"), F.col(text_col), *[F.col(c) for c in payload]))
    return hits.groupBy(key).agg(best.alias("_best")).select(
        key,
        F.col(f"_best.{text_col}").alias(text_col),
        *[F.col(f"_best.{c}").alias(c) for c in payload],
        F.col("_best._prefix").alias(code_col),
    )


def day_spine(df: DataFrame, start: Column, end: Column, name: str = "day") -> DataFrame:
    """One row per input row and day from ``start`` to ``end`` inclusive; empty ranges give none.

    The days are generated next to each row (no range join); the filter comes first
    because ``sequence`` counts down when start is after end.
    """
    return df.filter(start <= end).withColumn(name, F.explode(F.sequence(start, end)))


def exists_flag(df: DataFrame, df_key: str, other: DataFrame, other_key: str, name: str) -> DataFrame:
    """0/1 column telling whether ``df_key`` appears in ``other``; never multiplies rows."""
    keys = other.select(F.col(other_key).alias("_exists_key")).distinct().withColumn("_exists_hit", F.lit(1))
    joined = df.join(keys, df[df_key] == keys["_exists_key"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_exists_hit"), F.lit(0))).drop("_exists_key", "_exists_hit")


def _with_events(probes: DataFrame, events: DataFrame, key: str, order: F.Column, ev_order: F.Column) -> DataFrame:
    """Probes and events in one frame: probe columns are NULL on event rows, ``_ev`` only on event rows."""
    types = {f.name: f.dataType for f in probes.schema.fields}
    pr = probes.withColumns({"_o": order, "_is_probe": F.lit(True)})
    pr = pr.withColumn("_ev", F.lit(None).cast(pr.schema["_o"].dataType))
    ev = events.select(
        *[(F.col(key) if c == key else F.lit(None).cast(t)).alias(c) for c, t in types.items()],
        ev_order.alias("_o"),
        F.lit(False).alias("_is_probe"),
    ).withColumn("_ev", F.col("_o"))
    return pr.unionByName(ev)


def last_event_before(probes: DataFrame, events: DataFrame, key: str, ts: str, out: str) -> DataFrame:
    """Add ``out``: the latest event time of the same ``key`` strictly before each probe's ``ts``.

    Two phases keep every window small even for a huge key: within the probe's own day
    a running maximum over that (key, day) only; for earlier days a running maximum over
    per-(key, day) aggregates, of which a key has one row per active day. Probe columns
    ride along with the probes, so nothing is joined back.
    """
    both = _with_events(probes, events, key, F.col(ts), F.col(ts)).withColumn("_day", F.to_date("_o"))
    # Events at a probe's own time are not before it: they sort after probes of equal time.
    same_day = Window.partitionBy(key, "_day").orderBy(F.col("_o"), F.col("_ev").isNotNull()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = both.withColumn("_same", F.max("_ev").over(same_day)).filter(F.col("_is_probe"))
    per_day = events.groupBy(F.col(key), F.to_date(F.col(ts)).alias("_day")).agg(F.max(ts).alias("_day_max"))
    days = within.select(key, "_day").distinct().join(per_day, [key, "_day"], "full_outer")
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.max("_day_max").over(earlier)).select(key, "_day", "_before")
    found = within.join(days, [key, "_day"], "left").withColumn(out, F.greatest("_same", "_before"))
    return found.select(*probes.columns, out)


def first_event_after(
    probes: DataFrame, events: DataFrame, key: str, ts: str, order_id: str, out_ts: str, out_id: str
) -> DataFrame:
    """Add the (time, id) of the first event of the same ``key`` after each probe in (time, id) order.

    Same two phases as :func:`last_event_before`, looking forward: a running minimum
    over later rows of the probe's own (key, day), then over later days' minima.
    """
    stamp = F.struct(F.col(ts).alias("t"), F.col(order_id).cast("bigint").alias("i"))
    both = _with_events(probes, events, key, stamp, stamp).withColumn("_day", F.to_date("_o.t"))
    # An event with exactly the probe's own stamp is not after it: probes sort first among equals.
    later_same_day = (
        Window.partitionBy(key, "_day")
        .orderBy(F.col("_o").desc(), F.col("_ev").isNotNull())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = both.withColumn("_same", F.min("_ev").over(later_same_day)).filter(F.col("_is_probe"))
    per_day = events.groupBy(F.col(key), F.to_date(F.col(ts)).alias("_day")).agg(F.min(stamp).alias("_day_min"))
    days = within.select(key, "_day").distinct().join(per_day, [key, "_day"], "full_outer")
    later = Window.partitionBy(key).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_after", F.min("_day_min").over(later)).select(key, "_day", "_after")
    first = F.least("_same", "_after")
    found = within.join(days, [key, "_day"], "left")
    return found.select(*probes.columns, first.getField("t").alias(out_ts), first.getField("i").alias(out_id))


def may_be_in(column: str, rows: DataFrame, most_words: int = 1 << 21) -> Column:
    """False for most values of ``column`` that ``rows`` does not have, true for all that it has.

    Rows that a join would drop can so be left out before they are shuffled. Every value
    sets one of eight bits for each value there is, in at most ``most_words`` words of 64
    bits (16 MB); beyond that more values pass, and the join still decides. NULL is a value.
    """
    words = min(rows.count() // 8 + 1, most_words)
    slot = F.pmod(F.xxhash64(column), F.lit(64 * words))
    word, bit = F.shiftright(slot, 6).cast("int"), F.pmod(slot, F.lit(64)).cast("int")
    bits = rows.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "bit")).alias("bits"))
    places = rows.sparkSession.range(words).select(F.col("id").cast("int").alias("word")).join(bits, "word", "left")
    filled = places.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
    return F.getbit(F.get(filled.select("words.bits").scalar(), word), bit) == 1
