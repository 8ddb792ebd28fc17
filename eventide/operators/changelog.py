"""As-of enrichment that answers at once and corrects itself once (batch replay).

Both inputs are replayed in arrival order: by ``arrival``, versions before facts at equal
times, then ``seq``. Each input's watermark is the highest event time it has delivered; the
joint watermark ``W`` is the lower of the two (none until both have delivered a row).

* On arrival a fact gets **revision 0**: the as-of answer over the versions delivered so far.
* A fact whose time is at or below ``W`` on arrival is **late**: it gets only revision 0.
* Otherwise it **settles** when ``W`` first reaches its time (or at the end of input) and is
  matched again against the versions delivered by then; **revision 1** is emitted only when
  the payload changed (two nulls are equal).

How it is computed, without per-key buffers:

1. A fact lifts its own feed's watermark to its time, so ``W`` reaches that time when the first version
   of the same time or later is delivered. One ordered scan, backwards in event time, finds that delivery
   for every fact; a fact that arrives after it is late.
2. "The newest version at or before ``ts`` that was delivered by a bound" is found in one pass over
   each key's versions and facts in order of time. Versions that a newer one preceded in delivery can
   be no answer any more; the others rise in both orders, so a binary search finds the answer.
   A hot key is cut into slices of time; a fact without an answer in its own slice is asked once
   more in the newest earlier slice that has one.

Facts travel whole through both steps, so nothing is joined back, and copies of a fact, which the second
step sees side by side, are dropped there.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import ordered
from eventide.session import scratch_root

LONG_MAX = 9_223_372_036_854_775_807
LONG_MIN = -LONG_MAX - 1
#: Rows in one range of event time. Each range costs one row of a broadcast table.
ROWS_PER_RANGE = 250_000
#: Facts without a key match nothing, so they are spread over this many groups.
SHARES = 1024


def _version_type(versions: DataFrame, values: Sequence[str], ts: str, seq: str) -> T.StructType:
    fields = {**{v: v for v in values}, "version_ts": ts, "version_seq": seq}
    return T.StructType([T.StructField(name, versions.schema[c].dataType, True) for name, c in fields.items()])


def settle_points(facts: DataFrame, versions: DataFrame, *, ts: str = "ts", seq: str = "seq", arrival: str = "arrival",
                  rows_per_block: int = ROWS_PER_RANGE) -> DataFrame:
    """The facts with ``_settle``: the delivery of the first version of their time or later, or null.

    A delivery is a struct of the arrival in microseconds (``at``) and the ``seq``.
    """
    delivery = F.struct(F.unix_micros(arrival).alias("at"), F.col(seq).alias("seq"))
    both = facts.withColumns({"_time": F.unix_micros(ts), "_kind": F.lit(0)}).unionByName(
        versions.select(F.unix_micros(ts).alias("_time"), F.lit(1).alias("_kind"), delivery.alias("_delivery")),
        allowMissingColumns=True)
    both = ordered.range_blocks(both, F.col("_time"), min(rows_per_block, ROWS_PER_RANGE))
    scanned = ordered.scan(both, F.col("_delivery"), ["_time", "_kind"], how="min", reverse=True, out="_settle")
    return scanned.where("_kind = 0").select(*facts.columns, "_settle")


def asof_changelog(facts: DataFrame, versions: DataFrame, on: str, values: Sequence[str], *,
                   ts: str = "ts", seq: str = "seq", arrival: str = "arrival",
                   rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """One row per fact: its columns, ``late``, and the matched version struct (or null) on
    arrival (``_a0``) and at settlement (``_a1``, null for late facts). Rows of an input that share
    their ``seq`` are copies and count once; facts with a null key never match."""
    answers = changelog_step(facts, versions, on, values, ts=ts, seq=seq, arrival=arrival, final=True,
                             rows_per_block=rows_per_block)
    return answers.select(*facts.columns, "late", "_a0", "_a1")


def _newest_delivered(names: Sequence[str], on: str, seq: str):
    """Answers the facts of sorted rows: of the versions before each, the last one delivered by its bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last, delivered, versions = None, None, [], []
        for batch in batches:
            groups = zip(batch.column(on).to_pylist(), batch.column(ordered.BLOCK).to_numpy().tolist())
            bounds = [batch.column(c).to_numpy().tolist() for c in ("_at0", "_seq0", "_at1", "_seq1")]
            is_fact = batch.column("_fact").to_numpy(zero_copy_only=False)
            payload = zip(*[batch.column(n).to_pylist() for n in names])
            kept, first, second = is_fact.copy(), [], []
            for i, (g, fact, number, a0, s0, a1, s1, version) in enumerate(zip(
                    groups, is_fact.tolist(), batch.column(seq).to_pylist(), *bounds, payload)):
                if g != group:
                    group, last, delivered, versions = g, None, [], []
                if not fact:
                    while delivered and delivered[-1] > (a0, s0):
                        delivered.pop()
                        versions.pop()
                    delivered.append((a0, s0))
                    versions.append(version)
                elif number == last:
                    kept[i] = False
                else:
                    last = number
                    for found, bound in ((first, (a0, s0)), (second, (a1, s1))):
                        at = bisect.bisect_right(delivered, bound)
                        found.append(versions[at - 1] if at else None)
            facts = batch.filter(pa.array(kept)).drop_columns(list(names))
            columns = {n: facts.column(n) for n in facts.schema.names}
            for n, found in enumerate((first, second)):
                columns[f"_found{n}"] = pa.array([v is not None for v in found], pa.bool_())
                for i, name in enumerate(names):
                    columns[f"{name}{n}"] = pa.array([v and v[i] for v in found], batch.column(name).type)
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _delivered(asked: DataFrame, vers: DataFrame, order: DataFrame, on: str, values: Sequence[str], *, seq: str, ts: str,
               arrival: str, rows_per_block: int) -> DataFrame:
    """For each row of ``asked`` the newest version at or before its time that was delivered by each of its two bounds.

    Returns the rows with the versions as ``_a0`` and ``_a1`` (null without one). ``order`` holds the key and
    the time ``_t`` of all rows, from which hot keys are found.
    """
    version = _version_type(vers, values, ts, seq)
    names = [f"_v{i}" for i in range(len(version))]
    columns = [c for c in asked.columns if not c.startswith(("_at", "_seq"))]
    asked = asked.withColumns({"_t": F.unix_micros(ts), "_fact": F.lit(True)})
    payload = [*[F.col(v) for v in values], F.unix_micros(ts), F.col(seq)]
    known = vers.select(on, F.unix_micros(ts).alias("_t"), F.lit(False).alias("_fact"), F.unix_micros(arrival).alias("_at0"),
                        F.col(seq).alias("_seq0"), F.lit(LONG_MIN).alias("_at1"), F.lit(LONG_MIN).alias("_seq1"),
                        *[c.alias(n) for c, n in zip(payload, names)])
    hot = None
    if ordered.has_hot_keys(order, [on], rows_per_block):
        hot = ordered.hot_keys(order, [on], F.col("_t"), rows_per_block).checkpoint()
        known = ordered.key_blocks(known, [on], F.col("_t"), rows_per_block, hot=hot)
        asked = ordered.key_blocks(asked, [on], F.col("_t"), rows_per_block, hot=hot)
    else:
        asked, known = (rows.withColumn(ordered.BLOCK, F.lit(0).cast("long")) for rows in (asked, known))
    share = F.pmod(F.xxhash64(seq), F.lit(SHARES))
    asked = asked.withColumn(ordered.BLOCK, F.when(F.col(on).isNull(), share).otherwise(F.col(ordered.BLOCK)))

    def answered(asked: DataFrame, known: DataFrame) -> DataFrame:
        both = (asked.unionByName(known, allowMissingColumns=True).repartition(on, ordered.BLOCK)
                .sortWithinPartitions(on, ordered.BLOCK, "_t", "_fact", "_seq0", seq))
        found = [T.StructField(f"_found{n}", T.BooleanType()) for n in "01"]
        types = [both.schema[name].dataType for name in names]
        fields = [[T.StructField(f"{name}{n}", kind) for name, kind in zip(names, types)] for n in "01"]
        rows = both.mapInArrow(_newest_delivered(names, on, seq), T.StructType(
            [*asked.schema, found[0], *fields[0], found[1], *fields[1]]))

        def answer(n: str) -> Column:
            parts = [F.col(f"{name}{n}") for name in names]
            parts[-2] = F.timestamp_micros(parts[-2])
            return F.when(F.col(f"_found{n}"), F.struct(*[c.alias(f.name) for c, f in zip(parts, version)])).alias(f"_a{n}")
        return rows.select(*asked.columns, answer("0"), answer("1"))

    first = answered(asked, known)
    if hot is None:
        return first.select(*columns, "_a0", "_a1")
    first = first.checkpoint()
    # the earliest delivery of each slice of a hot key: one row for every slice
    known = known.join(F.broadcast(hot.select(on)), on, "left_semi")
    slices = (known.groupBy(on, ordered.BLOCK)
              .agg(F.min(F.struct(F.col("_at0").alias("at"), F.col("_seq0").alias("seq"))).alias("_min"))
              .groupBy(on).agg(F.collect_list(F.struct(ordered.BLOCK, "_min")).alias("_slices")))
    unanswered = {n: F.col(f"_a{n}").isNull() & (F.col(f"_at{n}") > LONG_MIN) for n in "01"}
    again = F.col(on).isNotNull() & (F.col(ordered.BLOCK) > 0) & (unanswered["0"] | unanswered["1"])
    done, asked_again = first.where(~again), first.where(again)
    for n in "01":
        by = F.struct(F.col(f"_at{n}").alias("at"), F.col(f"_seq{n}").alias("seq"))
        earlier = F.filter("_slices", lambda s: (s[ordered.BLOCK] < F.col(ordered.BLOCK)) & (s["_min"] <= by))
        more = (asked_again.where(unanswered[n]).join(F.broadcast(slices), on)
                .withColumn(ordered.BLOCK, F.array_max(F.transform(earlier, lambda s: s[ordered.BLOCK])))
                .where(F.col(ordered.BLOCK).isNotNull()).select(*asked.columns))
        found = answered(more, known).select(seq, F.col(f"_a{n}").alias("_earlier"))
        asked_again = (asked_again.join(found, seq, "left").withColumn(f"_a{n}", F.coalesce(f"_a{n}", "_earlier"))
                       .drop("_earlier"))
    return done.unionByName(asked_again).select(*columns, "_a0", "_a1")


def revisions(answers: DataFrame, render: Callable[[Column], Column], columns: Sequence[str],
              decides: int = 1) -> DataFrame:
    """Revision rows from per-fact answers.

    ``render`` turns a matched-version struct (or null) into the output columns; the first
    ``decides`` of them decide a correction: revision 1 is emitted when a non-late fact's
    answer at settlement differs from its first answer in those columns (nulls compare equal).
    """
    first = render(F.col("_a0"))
    second = render(F.col("_a1"))
    same = F.lit(True)
    for a, b in list(zip(first, second))[:decides]:
        same = same & a.eqNullSafe(b)
    # both rows of a fact come from one pass over the answers
    rows = F.array(F.struct(*first, F.lit(0).alias("revision")),
                   F.when(~F.col("late") & ~same, F.struct(*second, F.lit(1).alias("revision"))))
    return answers.select(*columns, F.inline(F.filter(rows, lambda r: r.isNotNull())), "late")


def changelog_step(facts: DataFrame, versions: DataFrame, on: str, values: Sequence[str], *,
                   seen: DataFrame | None = None, pending: DataFrame | None = None, reached=None, ts: str = "ts",
                   seq: str = "seq", arrival: str = "arrival", final: bool = False,
                   rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """One micro-batch of :func:`asof_changelog`, against state carried from earlier batches.

    ``facts`` and ``versions`` are the rows delivered in this batch, all arriving after the rows of
    earlier batches. ``seen`` holds the versions of earlier batches, ``pending`` the earlier facts
    still waiting to settle (fact columns plus their revision-0 answer ``_a0``), and ``reached`` the
    highest version time delivered before this batch. With ``final`` the input ends after this
    batch, so every fact still waiting settles at its end.

    Returns one row per fact that arrived in this batch (``_new``) or was pending, with the fact
    columns, ``late``, ``_a0``, ``_a1`` and ``_settled``. Facts with a key that are neither late nor
    settled are the ones pending after this batch.
    """
    values = list(values)
    scratch_root(facts.sparkSession)  # registers a checkpoint folder when the cluster names none
    columns = facts.columns
    version = _version_type(versions, values, ts, seq)
    asked = facts.withColumns({"_first": F.lit(None).cast(version), "_new": F.lit(True)})
    if pending is not None:
        asked = asked.unionByName(pending.select(*columns, F.col("_a0").cast(version).alias("_first"),
                                                 F.lit(False).alias("_new")))
    vers = versions.where(F.col(on).isNotNull())
    if seen is not None:
        older = seen.select(*versions.columns).where(F.col(on).isNotNull())
        vers = vers.unionByName(older.join(asked.select(on).distinct(), on, "left_semi").select(*versions.columns))
    order = asked.select(on, F.unix_micros(ts).alias("_t")).unionByName(vers.select(on, F.unix_micros(ts).alias("_t")))

    asked = settle_points(asked, versions, ts=ts, seq=seq, arrival=arrival, rows_per_block=rows_per_block)
    arrived, most, none = F.unix_micros(arrival), F.lit(LONG_MAX), F.lit(LONG_MIN)
    passed = F.coalesce(F.col("_settle.at") <= arrived, F.lit(False))
    if reached is not None:
        passed = passed | (F.col(ts) <= F.lit(reached).cast("timestamp"))
    asked = asked.withColumn("late", F.col("_new") & passed)
    settled = ~F.col("late") & (F.col("_settle").isNotNull() | F.lit(final))
    asked = asked.withColumn("_settled", settled & F.col(on).isNotNull())
    # the last delivery that counts for each answer: before every delivery where no answer is due
    asked = asked.withColumns({
        "_at0": F.when(F.col("_new"), arrived).otherwise(none), "_seq0": F.when(F.col("_new"), most).otherwise(none),
        "_at1": F.when(F.col("_settled"), F.coalesce("_settle.at", most)).otherwise(none),
        "_seq1": F.when(F.col("_settled"), F.coalesce("_settle.seq", most)).otherwise(none)}).drop("_settle")
    answers = _delivered(asked, vers, order, on, values, seq=seq, ts=ts, arrival=arrival, rows_per_block=rows_per_block)
    return answers.withColumn("_a0", F.coalesce("_a0", "_first")).drop("_first")
