"""Bed occupancy over time: claim/release replay, overlapping stays and midnight census."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import ts
from ledgerflow.operators.ordering import running_total

BED = ["room_id", "bed_id"]


def _events(stays: DataFrame) -> DataFrame:
    """Claim at ``admitted_at`` for each stay, release at ``left_at`` when present.

    ``kind`` orders releases (0) before claims (1) at equal times.
    """
    claims = stays.select(*BED, F.col("admission_id").alias("sid"),
                          F.col("admitted_at").alias("t"), F.lit(1).alias("kind"))
    releases = (stays.filter(F.col("left_at").isNotNull())
                .select(*BED, F.col("admission_id").alias("sid"),
                        F.col("left_at").alias("t"), F.lit(0).alias("kind")))
    return claims.unionByName(releases)


def next_claim_after_release(stays: DataFrame) -> DataFrame:
    """For each stay whose release follows its claim, the first later claim on its bed.

    Events are split per bed into time chunks; the nearest later claim is looked up inside
    the chunk, else taken from the first claim of the next chunk that has one. A bed with
    many stays is thereby processed as many independent pieces.
    """
    ev = _events(stays).withColumn("chunk", F.to_date("t"))
    ev = ev.withColumn("pos", F.struct("t", "kind", "sid"))
    claim_pos = F.when(F.col("kind") == 1, F.col("pos"))
    desc_in_chunk = (Window.partitionBy(*BED, "chunk").orderBy(F.col("pos").desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("next_in_chunk", F.last(claim_pos, ignorenulls=True).over(desc_in_chunk))
    chunks = ev.groupBy(*BED, "chunk").agg(F.min(claim_pos).alias("first_claim"))
    later_chunks = (Window.partitionBy(*BED).orderBy(F.col("chunk").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn("next_chunk_claim",
                               F.last("first_claim", ignorenulls=True).over(later_chunks))
    releases = (ev.filter(F.col("kind") == 0)
                .join(chunks.select(*BED, "chunk", "next_chunk_claim"), BED + ["chunk"])
                .select(F.col("sid"), F.coalesce("next_in_chunk", "next_chunk_claim").alias("nxt")))
    freed = stays.filter(F.col("left_at") > F.col("admitted_at")).select(F.col("admission_id").alias("sid"))
    return (releases.join(freed, "sid")
            .filter(F.col("nxt").isNotNull())
            .select("sid", F.col("nxt.sid").alias("nxt")))


def replay_bed_claims(stays: DataFrame) -> DataFrame:
    """Accepted stays of a per-bed claim/release replay.

    Events per bed run in order of time, releases before claims at equal times, then
    admission id. A claim is accepted when the bed is free; a release frees the bed only
    when its stay holds it. The accepted stays of a bed form a chain: the first claim, then
    the first claim after each accepted stay's release. The chain is followed by pointer
    doubling, so the number of joins grows with the logarithm of the longest chain rather
    than its length; each step is checkpointed to the shared checkpoint folder, which keeps
    plans short and lets a lost executor's work be recovered from storage. Returns
    ``admission_id`` of every accepted stay.

    ``stays`` must hold one row per stay with non-NULL ``room_id`` and ``bed_id``.
    """
    first = (stays.groupBy(*BED)
             .agg(F.min(F.struct("admitted_at", "admission_id")).alias("f"))
             .select(F.col("f.admission_id").alias("sid")))
    jumps = [next_claim_after_release(stays).checkpoint()]
    while not jumps[-1].isEmpty():
        cur = jumps[-1]
        nxt = (cur.alias("a").join(cur.alias("b"), F.col("a.nxt") == F.col("b.sid"))
               .select(F.col("a.sid").alias("sid"), F.col("b.nxt").alias("nxt")))
        jumps.append(nxt.checkpoint())
    jumps.pop()
    reached = first.checkpoint()
    for jump in reversed(jumps):
        step = reached.join(jump, "sid").select(F.col("nxt").alias("sid"))
        reached = reached.unionByName(step).distinct().checkpoint()
    return reached.select(F.col("sid").alias("admission_id"))


def covering_ranges(first: Column, last: Column, levels: int) -> Column:
    """Ranges (level, part) that cover the whole numbers from ``first`` to ``last`` exactly once.

    Part p of level k holds the 2^k numbers from p * 2^k on. At most two parts are taken per level,
    so their number grows with the logarithm of the length. ``last - first`` must be below 2^levels.
    """
    parts = []
    for level in range(levels + 1):
        low, high = -F.shiftright(-first, level), F.shiftright(last + 1, level)
        for part, odd in ((low, low), (high - 1, high)):
            parts.append(F.when((low < high) & (F.pmod(odd, F.lit(2)) == 1), F.struct(
                F.lit(level).alias("level"), part.alias("part"))))
    return F.array_compact(F.array(*parts))


def ranges_around(number: Column, levels: int) -> Column:
    """The range (level, part) of every level that holds ``number``."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright(number, level).alias("part"))
                     for level in range(levels + 1)])


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Pairs of stays whose occupancy of the same bed overlaps.

    A stay occupies its bed from ``admitted_at`` to ``left_at`` (open without end). The days of a
    stay are covered by a few ranges of 1, 2, 4, ... days. The later-starting stay of a pair looks
    up the ranges around its first day and so meets each earlier stay still present exactly once;
    rows per stay grow with the logarithm of its length.
    """
    occupied = stays.filter(F.col("left_at").isNull() | (F.col("left_at") > F.col("admitted_at")))
    horizon = occupied.agg(F.min("admitted_at"), F.max("admitted_at")).first()
    if horizon[0] is None:
        horizon = (dt.datetime(1970, 1, 1),) * 2
    levels = ((horizon[1] - horizon[0]).days + 1).bit_length()

    def day(time: Column) -> Column:
        return F.unix_date(F.to_date(time))

    # No stay starts after the horizon, so later days can't matter.
    end = F.least(day(F.coalesce("left_at", ts(horizon[1]))), day(ts(horizon[1])))
    a = occupied.select(
        *BED, F.col("admission_id").alias("a_id"), F.col("admitted_at").alias("a_start"),
        F.col("left_at").alias("a_end"), F.explode(covering_ranges(day(F.col("admitted_at")), end, levels)).alias("days"))
    b = occupied.select(*BED, F.col("admission_id").alias("b_id"), F.col("admitted_at").alias("b_start"),
                        F.col("left_at").alias("b_end"),
                        F.explode(ranges_around(day(F.col("admitted_at")), levels)).alias("days"))
    pairs = a.select("*", "days.*").join(b.select("*", "days.*").drop("days"), [*BED, "level", "part"]).filter(
        ((F.col("a_start") < F.col("b_start"))
         | ((F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))))
        & (F.col("a_end").isNull() | (F.col("a_end") > F.col("b_start"))))
    return pairs.select(
        F.least("a_id", "b_id").alias("first_admission_id"),
        F.greatest("a_id", "b_id").alias("second_admission_id"),
        *BED,
        F.col("b_start").alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"),
    )


def _first_midnight(time: Column) -> Column:
    """The day whose midnight is the first one at or after ``time``."""
    day = F.to_date(time)
    return F.when(time == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def occupancy_changes(stays: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(room_id, bed_id, day, stays, beds): how a bed's midnight occupancy changes on a day.

    A stay occupies midnight t in [first_day, last_day] when ``admitted_at`` <= t and ``left_at`` is
    NULL or later. ``stays`` is the change in the number of stays in the bed; ``beds`` is 1 when the
    bed becomes occupied, -1 when it becomes free, else 0. A stay adds two changes, however long it
    is; it ends on the day after ``last_day`` at the latest.
    """
    low, high = F.lit(first_day).cast("date"), F.date_add(F.lit(last_day).cast("date"), 1)
    spans = stays.select(*BED, F.greatest(_first_midnight(F.col("admitted_at")), low).alias("start"),
                         F.least(F.coalesce(_first_midnight(F.col("left_at")), high), high).alias("end"))
    turns = spans.filter("start < end").select(*BED, F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))).alias("turn")).select(*BED, "turn.*")
    # NULL beds of one room count as one bed, so keys are compared with a value of their own.
    per_day = turns.groupBy(*BED, "day").agg(F.sum("step").alias("stays")).filter("stays <> 0")
    keyed = per_day.withColumn("bed", F.struct(*[F.coalesce(F.col(c), F.lit(-(1 << 63))).alias(c) for c in BED]))
    summed = running_total(keyed, ["bed"], [F.col("day").asc()], "stays",
                           F.shiftright(F.unix_date("day"), 8), "present")
    before = F.col("present") - F.col("stays")
    return summed.select(*BED, "day", "stays", ((F.col("present") > 0).cast("int") - (before > 0).cast("int")).alias("beds"))
