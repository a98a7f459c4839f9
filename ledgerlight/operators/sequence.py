"""Ordered per-card computations that stay parallel when one card is hot.

A window partitioned by card alone sends every transaction of a card to one
task; a card holding a large share of the feed would then serialise the job.
These operators cut each card's timeline into chunks and window over
``(card, chunk)`` instead.  What a chunk needs from earlier chunks (the
previous row, running offsets, the open session's start) is carried from one
small row per ``(card, chunk)``: that summary is windowed per card, which is
bounded by the number of chunks of the card, and joined back on
``(card, chunk)``.  The join reuses the windowed side's partitioning, so only
the summary moves.

Chunk widths are either fixed (seconds) or ``"auto"``: a card with more than
``target_rows`` rows then gets a power-of-two width, from a day down to a
second, so that a chunk holds about that many of its rows on average.  Every
other card is one chunk.

Trailing-window counts are differences of running counts read at probe
times, so they work with any chunk width as well.  Rows must have a non-NULL
order time; ties in time are broken by ``tie``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
TARGET_ROWS = 1_000_000
_US, _CHUNK, _WIDTH = "_seq_us", "_seq_chunk", "_seq_width"


def chunk_widths(df: DataFrame, key: str, ts: str, target_rows: int = TARGET_ROWS,
                 max_width: int = DAY_SECONDS, min_width: int = 1) -> DataFrame:
    """For keys with over ``target_rows`` rows, a power-of-two chunk width in seconds giving about that many a chunk."""
    t = F.unix_seconds(F.col(ts))
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), (F.max(t) - F.min(t) + 1).alias("_span"))
    stats = stats.where(F.col("_n") > target_rows)
    ideal = F.col("_span") * F.lit(float(target_rows)) / F.col("_n")
    capped = F.least(F.greatest(ideal, F.lit(float(min_width))), F.lit(float(max_width)))
    width = F.pow(F.lit(2.0), F.floor(F.log2(capped))).cast("long")
    return stats.select(key, F.least(width, F.lit(max_width)).alias(_WIDTH))


def _chunked(df: DataFrame, key: str, ts: str, width: int | str, target_rows: int) -> DataFrame:
    us = F.unix_micros(F.col(ts))
    if width == "auto":
        widths = chunk_widths(df, key, ts, target_rows)
        with_w = df.join(widths, key, "left")
        chunk = F.coalesce(F.floor(F.col(_US) / (F.col(_WIDTH) * 1_000_000)), F.lit(0))
        # The join leaves rows partitioned by key, which would satisfy the window and keep a busy key in one task.
        return with_w.withColumn(_US, us).withColumn(_CHUNK, chunk).repartition(key, _CHUNK)
    return df.withColumn(_US, us).withColumn(_CHUNK, F.floor(F.col(_US) / F.lit(int(width) * 1_000_000)))


def _chunk_window(key: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(key, _CHUNK).orderBy(*[F.col(c) for c in order])


def with_previous(df: DataFrame, key: str, carry: Sequence[str], ts: str = "transaction_timestamp",
                  tie: str = "trans_num", width: int | str = "auto", prefix: str = "prev_",
                  target_rows: int = TARGET_ROWS) -> DataFrame:
    """Add ``prev_<c>`` for ``ts``, ``tie`` and every ``carry`` column: the key's previous row.

    The first row of a key gets NULLs.  The result keeps the internal chunk
    columns, dropped by :func:`drop_internal`.
    """
    fields = [ts, tie] + [c for c in carry if c not in (ts, tie)]
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    base = _chunked(df, key, ts, width, target_rows)
    inside = base.withColumn("_prev_in", F.lag(packed).over(_chunk_window(key, [ts, tie])))
    # Summarise from the windowed rows: they are already partitioned by (key, chunk).
    last = inside.groupBy(key, _CHUNK).agg(F.max(packed).alias("_last"))
    per_key = Window.partitionBy(key).orderBy(_CHUNK)
    carried = last.select(key, _CHUNK, F.lag("_last").over(per_key).alias("_carry"))
    joined = inside.join(carried, [key, _CHUNK], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_carry"))
    out = joined.withColumns({f"{prefix}{c}": prev[c] for c in fields})
    return out.drop("_prev_in", "_carry")


def with_running_sums(df: DataFrame, key: str, measures: dict[str, Column],
                      ts: str = "transaction_timestamp", tie: str | Sequence[str] = "trans_num",
                      width: int | str = "auto", target_rows: int = TARGET_ROWS) -> DataFrame:
    """Add running sums (up to and including each row, in key order) named by ``measures``.

    ``tie`` may list several columns that order rows sharing the same time.
    """
    ties = [tie] if isinstance(tie, str) else list(tie)
    base = _chunked(df, key, ts, width, target_rows).withColumns({f"_m_{n}": c for n, c in measures.items()})
    upto = _chunk_window(key, [ts, *ties]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = base.withColumns({f"_in_{n}": F.sum(f"_m_{n}").over(upto) for n in measures})
    totals = inside.groupBy(key, _CHUNK).agg(*[F.sum(f"_m_{n}").alias(f"_t_{n}") for n in measures])
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, _CHUNK, *[F.sum(f"_t_{n}").over(before).alias(f"_o_{n}") for n in measures])
    joined = inside.join(offsets, [key, _CHUNK], "left")
    out = joined.withColumns({n: F.col(f"_in_{n}") + F.coalesce(F.col(f"_o_{n}"), F.lit(0))
                              for n in measures})
    return out.drop(*[f"_{p}_{n}" for n in measures for p in ("m", "in", "o")])


def with_session_start(df: DataFrame, key: str, gap_seconds: int, ts: str = "transaction_timestamp",
                       tie: str = "trans_num", width: int | str = "auto",
                       out: str = "session_start", target_rows: int = TARGET_ROWS) -> DataFrame:
    """Add the start time of each row's session: a new session begins at a key's first
    row and at every row more than ``gap_seconds`` after the previous one.

    One chunk summary carries both what a chunk's first row needs (the previous
    chunk's last time) and what its rows need when no session starts before
    them in the chunk (the latest start in earlier chunks).
    """
    gap_us = gap_seconds * 1_000_000
    base = _chunked(df, key, ts, width, target_rows)
    w = _chunk_window(key, [ts, tie])
    inside = base.withColumn("_prev_us", F.lag(F.col(_US)).over(w))
    # Starts decided inside the chunk: every row but the first knows its predecessor.
    inside = inside.withColumn("_istart", F.when(F.col(_US) - F.col("_prev_us") > gap_us, F.col(ts)))
    summary = inside.groupBy(key, _CHUNK).agg(
        F.min(_US).alias("_first_us"), F.max(_US).alias("_last_us"), F.min(ts).alias("_first_ts"),
        F.max("_istart").alias("_last_istart"))
    per_key = Window.partitionBy(key).orderBy(_CHUNK)
    carry_last = F.lag("_last_us").over(per_key)
    chained = summary.withColumn("_carry_last_us", carry_last)
    first_starts = F.col("_carry_last_us").isNull() | (F.col("_first_us") - F.col("_carry_last_us") > gap_us)
    chained = chained.withColumn(
        "_chunk_start", F.coalesce(F.col("_last_istart"), F.when(first_starts, F.col("_first_ts"))))
    chained = chained.withColumn(
        "_carry_start", F.max("_chunk_start").over(per_key.rowsBetween(Window.unboundedPreceding, -1)))
    joined = inside.join(chained.select(key, _CHUNK, "_carry_last_us", "_carry_start"), [key, _CHUNK], "left")
    is_start = F.when(F.col("_prev_us").isNull(),
                      F.col("_carry_last_us").isNull() | (F.col(_US) - F.col("_carry_last_us") > gap_us)) \
        .otherwise(F.col(_US) - F.col("_prev_us") > gap_us)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = joined.withColumn("_start", F.when(is_start, F.col(ts)))
    result = starts.withColumn(out, F.coalesce(F.max("_start").over(upto), F.col("_carry_start")))
    return result.drop("_prev_us", "_istart", "_carry_last_us", "_carry_start", "_start")


def trailing_counts(df: DataFrame, key: str, spans: dict[str, int], amount_spans: dict[str, int],
                    amount: str = "amt", ts: str = "transaction_timestamp", tie: str = "trans_num",
                    carry: Sequence[str] = (), width: int | str = "auto",
                    target_rows: int = TARGET_ROWS) -> DataFrame:
    """Per row ``(key, tie, *carry)``: how many other rows of the key fall in ``[t - span, t]``,
    and the sum of their non-NULL ``amount`` for each amount span.  Rows at exactly ``t`` count.

    Each row adds its count and amount to a running sum over the key's
    timeline and drops probes at ``t + 1 µs`` and ``t - span`` that only read
    it (probes sort before real rows at equal times).  A window count is then
    ``running(t + 1 µs) - running(t - span) - 1``.  Amounts are summed as
    decimals so the differences are exact.  ``tie`` should identify a row.
    """
    dec = "decimal(38,6)"
    us = F.unix_micros(F.col(ts))
    amt = F.coalesce(F.col(amount).cast(dec), F.lit(0).cast(dec))
    offsets = [("end", 1)] + [(f"start_{s}", -s * 1_000_000) for s in dict.fromkeys([*spans.values(), *amount_spans.values()])]
    carried = [F.col(c).alias(f"_carry_{c}") for c in carry]
    real = df.select(F.col(key), F.col(tie).alias("_origin"), us.alias("_t"), F.lit(1).alias("_kind"),
                     F.lit("").alias("_probe"), F.lit(1).cast("long").alias("_c"), amt.alias("_a"),
                     F.lit(0).cast(dec).alias("_own"))
    probe = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(o).cast("long").alias("off"))
                                for n, o in offsets])).alias("_p")
    probe_rows = df.select(F.col(key), F.col(tie).alias("_origin"), us.alias("_t0"), amt.alias("_own"),
                           *carried, probe) \
        .select(key, "_origin", (F.col("_t0") + F.col("_p.off")).alias("_t"), F.lit(0).alias("_kind"),
                F.col("_p.name").alias("_probe"), F.lit(0).cast("long").alias("_c"), F.lit(0).cast(dec).alias("_a"),
                "_own", *[f"_carry_{c}" for c in carry])
    timeline = probe_rows.unionByName(real, allowMissingColumns=True).withColumn("_ts", F.timestamp_micros("_t"))
    run = with_running_sums(timeline, key, {"_rc": F.col("_c"), "_ra": F.col("_a")}, ts="_ts",
                            tie=["_kind", "_origin", "_probe"], width=width, target_rows=target_rows)
    pick = lambda name, col: F.max(F.when(F.col("_probe") == name, F.col(col)))
    read = run.where(F.col("_kind") == 0).groupBy(key, "_origin").agg(
        *[pick(n, "_rc").alias(f"_rc_{n}") for n, _ in offsets],
        *[pick(n, "_ra").alias(f"_ra_{n}") for n, _ in offsets],
        F.max("_own").alias("_own"), *[F.max(f"_carry_{c}").alias(c) for c in carry])
    cols = [F.col(key), F.col("_origin").alias(tie), *[F.col(c) for c in carry]]
    cols += [(F.col("_rc_end") - F.col(f"_rc_start_{s}") - 1).cast("bigint").alias(n) for n, s in spans.items()]
    cols += [(F.col("_ra_end") - F.col(f"_ra_start_{s}") - F.col("_own")).cast("double").alias(n)
             for n, s in amount_spans.items()]
    return read.select(*cols)


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(_US, _CHUNK, _WIDTH)
