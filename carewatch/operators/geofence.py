"""The geofence job: who entered or left a monitored block.

Rules, per (card, block), with rows ordered by arrival batch, then device
time (whole seconds), then log position, then zone:

1. A row is late when its time is strictly earlier than the newest time of
   the rows before it; late rows are ignored. Equal times are accepted.
2. Every accepted row becomes the current position, and is paired with the
   previous accepted one.
3. A crossing is an accepted row whose zone XOR the previous zone is 1:
   'Leave' when the new zone is 1 (outside), else 'Enter'. A key's first
   row never crosses; blocks are independent.
4. Within one batch, crossings of a key collapse: the last one when the first
   and last share a direction, else the first and the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions.timecols import (bucket, device_time_reason, device_timestamp,
                                          seconds_text, whole_seconds)
from carewatch.operators.ordered import neighbour

# Application id of card readers and the message type of a positioning message.
FENCE_APP = "APP_FENCE"
POSITION_TYPE = "定位"
# Strings that every positioning message holds, see ``jsontext.may_hold``.
SIGHTING_TEXTS = ((FENCE_APP,), (POSITION_TYPE,))
# Default arrival batch length in seconds.
BATCH_SECONDS = 600
# Alarm type code of a geofence alarm.
GEOFENCE_EVENT = 1

KEY = ["card_id", "block"]
ORDER = ["event_ts", "seq", "zone"]


def positioning_messages(decoded: DataFrame) -> DataFrame:
    """Decoded reader messages of the positioning type."""
    return decoded.where((F.col("app_id") == FENCE_APP) & (F.col("msg_type") == POSITION_TYPE))


def card_sightings(decoded: DataFrame) -> DataFrame:
    """One row per card id in a positioning message (repeats kept, nulls dropped).

    Columns: seq, arrival_ts, gateway_id, device_time, card_id.
    """
    return (positioning_messages(decoded)
            .select("seq", "arrival_ts", F.col("device_id").alias("gateway_id"), "device_time",
                    F.explode("card_ids").alias("card_id"))
            .where(F.col("card_id").isNotNull()))


def event_time_rejects(decoded: DataFrame) -> DataFrame:
    """Positioning messages dropped for a missing or invalid device time.

    Columns: seq, gateway_id, device_time, reason ('missing', 'format' or
    'calendar').
    """
    return (positioning_messages(decoded)
            .select("seq", F.col("device_id").alias("gateway_id"), "device_time",
                    device_time_reason(F.col("device_time")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def zone_observations(sightings: DataFrame, cards: DataFrame, gateways: DataFrame,
                      interval_s: int = BATCH_SECONDS) -> DataFrame:
    """Timed zone observations of monitored cards at registered readers.

    One row per valid sighting, matching monitored card row (class 0) and
    reader row; repeated registry rows repeat observations. Columns: seq,
    batch_id, card_id, gateway_id, block, location, zone, event_ts.
    """
    return (monitored_sightings(sightings, cards, gateways)
            .select("seq", bucket(F.col("arrival_ts"), interval_s).alias("batch_id"),
                    "card_id", "gateway_id", "block", "location", "zone", "event_ts"))


def monitored_sightings(sightings: DataFrame, cards: DataFrame, gateways: DataFrame) -> DataFrame:
    """Valid sightings of monitored cards at registered readers, before bucketing."""
    valid = sightings.where(device_time_reason(F.col("device_time")).isNull())
    monitored = cards.where(F.col("card_class") == 0).select("card_id")
    readers = gateways.select("gateway_id", "block", "location", "zone")
    return (valid.join(monitored, "card_id", "inner")
            .join(readers, "gateway_id", "inner")
            .select("seq", "arrival_ts", "card_id", "gateway_id", "block", "location", "zone",
                    whole_seconds(device_timestamp(F.col("device_time"))).alias("event_ts")))


def observation_lines(observations: DataFrame) -> DataFrame:
    """Operator text of each observation: 'time location gateway zone'."""
    return observations.select(
        "seq", "card_id",
        F.concat_ws(" ", seconds_text(F.col("event_ts")), F.col("location"),
                    F.col("gateway_id"), F.col("zone").cast("string")).alias("line"))


def batch_context(observations: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Per (card, block, batch): the newest time of earlier batches and the
    last accepted position before the batch.

    Rows of one batch are in time order, so only earlier batches can make a
    row late, and a late row never raises the newest time. A batch's last
    accepted row, if it has any, is its greatest row in (event_ts, seq,
    zone) order: that row holds the batch's newest time, and some row is
    accepted exactly when that time reaches the earlier newest time. So one
    summary row per key and batch, windowed by key, carries everything the
    rows of the next batches need.
    """
    key = [*scope, *KEY]
    position = F.struct("gateway_id", "zone", "event_ts")
    per_batch = observations.groupBy(*key, "batch_id").agg(
        F.max("event_ts").alias("batch_max"),
        F.max_by(position, F.struct(*ORDER)).alias("edge"))
    earlier = Window.partitionBy(*key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    with_newest = per_batch.withColumn("newest_ts", F.max("batch_max").over(earlier))
    accepted_edge = F.when(F.col("newest_ts").isNull() | (F.col("batch_max") >= F.col("newest_ts")), F.col("edge"))
    return (with_newest.withColumn("accepted_edge", accepted_edge)
            .select(*key, "batch_id", "newest_ts",
                    F.last("accepted_edge", ignorenulls=True).over(earlier).alias("carry")))


def flag_late(observations: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Add newest_ts (greatest earlier time of the key), is_late and carry
    (the last accepted position of earlier batches). ``scope`` columns
    extend the key, for running several variants in one pass."""
    flagged = observations.join(batch_context(observations, scope), [*scope, *KEY, "batch_id"], "inner")
    return flagged.withColumn(
        "is_late", F.coalesce(F.col("event_ts") < F.col("newest_ts"), F.lit(False)))


def late_observations(observations: DataFrame) -> DataFrame:
    """Observations older than the newest earlier observation of their card and block."""
    return (flag_late(observations).where("is_late")
            .select("seq", "batch_id", "card_id", "block", "gateway_id", "zone", "event_ts", "newest_ts"))


def ignored_sightings(sightings: DataFrame, cards: DataFrame, gateways: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every message and card that moved no position, with the first reason that applies.

    ``accepted`` holds the seq and card_id of accepted observations. Reasons:
    'unknown_card', 'ordinary_card', 'unknown_reader', 'bad_time', 'late'.
    """
    seen = sightings.dropDuplicates(["seq", "card_id"]).join(accepted.select("seq", "card_id"), ["seq", "card_id"], "left_anti")
    monitored = cards.groupBy("card_id").agg(F.max(F.col("card_class") == 0).alias("monitored"))
    readers = gateways.select("gateway_id").distinct().withColumn("registered", F.lit(True))
    reason = (F.when(F.col("monitored").isNull(), "unknown_card").when(~F.col("monitored"), "ordinary_card")
              .when(F.col("registered").isNull(), "unknown_reader")
              .when(device_time_reason(F.col("device_time")).isNotNull(), "bad_time").otherwise("late"))
    return (seen.join(monitored, "card_id", "left").join(readers, "gateway_id", "left")
            .select("seq", "card_id", "gateway_id", "arrival_ts", "device_time", reason.alias("reason")))


def position_state(observations: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Each accepted observation paired with the key's previous accepted one.

    Inside a batch the predecessor is the previous accepted row (a window
    partitioned by card, block and batch); the batch's first accepted row
    takes the carried position of earlier batches. Columns: seq, batch_id,
    card_id, block, gateway_id, zone, event_ts, prev_gateway_id, prev_zone,
    prev_event_ts (null for the key's first).
    """
    accepted = flag_late(observations, scope).where(~F.col("is_late"))
    within = F.lag(F.struct("gateway_id", "zone", "event_ts")).over(
        Window.partitionBy(*scope, *KEY, "batch_id").orderBy(*ORDER))
    paired = accepted.withColumn("prev", F.coalesce(within, F.col("carry")))
    return paired.select(*scope, "seq", "batch_id", "card_id", "block", "gateway_id", "zone", "event_ts",
                         F.col("prev.gateway_id").alias("prev_gateway_id"),
                         F.col("prev.zone").alias("prev_zone"),
                         F.col("prev.event_ts").alias("prev_event_ts"))


def zone_crossings(positions: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows whose zone flipped: an 'Enter' or a 'Leave'."""
    return (positions
            .where(F.col("prev_zone").isNotNull()
                   & (F.col("zone").bitwiseXOR(F.col("prev_zone")) == 1))
            .select(*scope, "seq", "batch_id", "card_id", "block", "gateway_id", "zone", "prev_zone", "event_ts",
                    F.when(F.col("zone") == 1, F.lit("Leave")).otherwise(F.lit("Enter")).alias("mode")))


def crossing_bounds(crossings: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """First and last crossing per batch, card and block, with their count."""
    described = F.struct("seq", "event_ts", "gateway_id", "mode")
    order = F.struct(*ORDER)
    bounds = (crossings.groupBy(*scope, "batch_id", "card_id", "block")
              .agg(F.count(F.lit(1)).alias("n_crossings"),
                   F.min_by(described, order).alias("first"),
                   F.max_by(described, order).alias("last")))
    return bounds.select(
        *scope, "batch_id", "card_id", "block", "n_crossings",
        *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last")
          for c in ("seq", "event_ts", "gateway_id", "mode")])


def geofence_alarms(bounds: DataFrame, interval_s: int = BATCH_SECONDS) -> DataFrame:
    """Collapsed crossings as alarm rows.

    Same direction first and last: the last crossing only; otherwise the
    first and the last. alarm_time is the batch end in epoch milliseconds.
    """
    def crossing(end: str):
        return F.struct(*[F.col(f"{end}_{c}").alias(c) for c in ("seq", "event_ts", "gateway_id", "mode")])
    emitted = F.when(F.col("first_mode") == F.col("last_mode"), F.array(crossing("last"))) \
        .otherwise(F.array(crossing("first"), crossing("last")))
    rows = bounds.select("batch_id", "card_id", "block", F.explode(emitted).alias("a"))
    return rows.select(
        "batch_id", "card_id", "block",
        F.col("a.seq").alias("seq"),
        F.col("a.event_ts").alias("event_ts"),
        F.col("a.gateway_id").alias("sensor_id"),
        F.col("a.mode").alias("mode"),
        seconds_text(F.col("a.event_ts")).alias("ts"),
        F.lit(GEOFENCE_EVENT).alias("event_type"),
        ((F.col("batch_id") + 1) * F.lit(interval_s * 1000)).alias("alarm_time"))


def geofence_extend() -> F.Column:
    """The alarm attribute map of a geofence alarm row: card_id, sensor_id, mode, ts."""
    return F.create_map(F.lit("card_id"), F.col("card_id"), F.lit("sensor_id"), F.col("sensor_id"),
                        F.lit("mode"), F.col("mode"), F.lit("ts"), F.col("ts"))


def geofence_envelope(alarms: DataFrame) -> DataFrame:
    """Alarm rows in the common envelope: alarm_time, event_type, extend."""
    return alarms.select("alarm_time", "event_type", geofence_extend().alias("extend"))


def geofence_pipeline(decoded: DataFrame, cards: DataFrame, gateways: DataFrame,
                      interval_s: int = BATCH_SECONDS) -> dict[str, DataFrame]:
    """All stages of the job, from decoded messages to alarm rows."""
    sightings = card_sightings(decoded)
    observations = zone_observations(sightings, cards, gateways, interval_s)
    positions = position_state(observations)
    crossings = zone_crossings(positions)
    bounds = crossing_bounds(crossings)
    return {"sightings": sightings, "observations": observations, "positions": positions,
            "crossings": crossings, "bounds": bounds, "alarms": geofence_alarms(bounds, interval_s)}


def latest_positions(positions: DataFrame) -> DataFrame:
    """Merge position updates into one row per (card, block): the latest accepted.

    Keeping the greatest (batch_id, event_ts, seq, zone) per key is an
    idempotent, order-free merge, so folding batch after batch into the table
    and merging every batch at once give the same table, and merging a batch
    again changes nothing.
    """
    payload = F.struct(
        F.col("seq").alias("last_seq"), F.col("event_ts").alias("last_event_ts"),
        F.col("gateway_id").alias("last_gateway_id"), F.col("zone").alias("last_zone"),
        "prev_event_ts", "prev_gateway_id", "prev_zone")
    return (positions.groupBy(*KEY).agg(F.max_by(payload, _final_order()).alias("s"))
            .select(*KEY, "s.*"))


def _final_order() -> F.Column:
    """Order of position rows for picking a key's final state.

    Copies of one sighting (a card listed twice in a message, or a reader on
    two registry lines) tie in (batch_id, event_ts, seq, zone). Taken in
    sequence, every copy after the first has its twin as predecessor, so the
    last one is a row whose predecessor equals itself; that row wins ties.
    """
    twin = F.coalesce((F.col("prev_gateway_id") == F.col("gateway_id"))
                      & (F.col("prev_zone") == F.col("zone"))
                      & (F.col("prev_event_ts") == F.col("event_ts")), F.lit(False))
    return F.struct("batch_id", *ORDER, twin.alias("twin"))


# Columns of the position state table kept by ``merge_position_table``.
POSITION_TABLE_SCHEMA = ("card_id string, block string, last_batch_id bigint, last_seq bigint, "
                         "last_event_ts timestamp, last_gateway_id string, last_zone int, "
                         "prev_event_ts timestamp, prev_gateway_id string, prev_zone int")


def empty_position_table(spark) -> DataFrame:
    """The position state table before the first batch."""
    return spark.createDataFrame([], POSITION_TABLE_SCHEMA)


def merge_position_table(table: DataFrame, batch_positions: DataFrame) -> DataFrame:
    """Upsert one batch of position rows into a position state table."""
    as_rows = batch_positions.select(
        *KEY, "batch_id", "seq", "event_ts", "zone", "gateway_id", "prev_event_ts", "prev_gateway_id", "prev_zone")
    current = table.select(
        *KEY, F.col("last_batch_id").alias("batch_id"), F.col("last_seq").alias("seq"),
        F.col("last_event_ts").alias("event_ts"), F.col("last_zone").alias("zone"),
        F.col("last_gateway_id").alias("gateway_id"), "prev_event_ts", "prev_gateway_id", "prev_zone")
    payload = F.struct(
        F.col("batch_id").alias("last_batch_id"), F.col("seq").alias("last_seq"),
        F.col("event_ts").alias("last_event_ts"), F.col("gateway_id").alias("last_gateway_id"),
        F.col("zone").alias("last_zone"), "prev_event_ts", "prev_gateway_id", "prev_zone")
    merged = (current.unionByName(as_rows).groupBy(*KEY)
              .agg(F.max_by(payload, _final_order()).alias("m")))
    return merged.select(*KEY, "m.*")


def continued_positions(table: DataFrame, observations: DataFrame, first_batch: int) -> DataFrame:
    """``position_state`` of new observations, going on from a position state table.

    A key's last accepted position holds its newest time, so that one row
    stands for everything before ``first_batch``.
    """
    stored = table.select(
        F.col("last_seq").alias("seq"), F.col("last_batch_id").alias("batch_id"), "card_id",
        F.col("last_gateway_id").alias("gateway_id"), "block", F.lit(None).cast("string").alias("location"),
        F.col("last_zone").alias("zone"), F.col("last_event_ts").alias("event_ts"))
    return position_state(observations.unionByName(stored)).where(F.col("batch_id") >= first_batch)


def cards_outside(table: DataFrame) -> DataFrame:
    """Keys whose latest accepted position is outside (zone 1)."""
    return (table.where(F.col("last_zone") == 1)
            .select("card_id", "block", "last_seq", "last_event_ts", "last_gateway_id"))


def card_outings(crossings: DataFrame) -> DataFrame:
    """Each Leave paired with the key's next crossing, which is then an Enter.

    Columns: card_id, block, leave_seq, left_ts, return_seq, returned_ts,
    duration_s (null while the outing is open).
    """
    nexts = neighbour(crossings, KEY, "batch_id", ORDER,
                      {"seq": "return_seq", "event_ts": "returned_ts"}, "next")
    return (nexts.where(F.col("mode") == "Leave")
            .select("card_id", "block", F.col("seq").alias("leave_seq"), F.col("event_ts").alias("left_ts"),
                    "return_seq", "returned_ts",
                    (F.unix_seconds("returned_ts") - F.unix_seconds("event_ts")).alias("duration_s")))


def card_alarm_summary(alarms: DataFrame) -> DataFrame:
    """Per card: alarms by direction, distinct blocks, latest alarm time."""
    return alarms.groupBy("card_id").agg(
        F.count_if(F.col("mode") == "Leave").alias("n_leave"),
        F.count_if(F.col("mode") == "Enter").alias("n_enter"),
        F.count_distinct("block").alias("n_blocks"),
        F.max("event_ts").alias("last_event_ts"))


def geofence_alarms_daily(alarms: DataFrame) -> DataFrame:
    """Alarms per block, UTC day of the event and direction, with distinct cards."""
    from carewatch.functions.timecols import utc_day
    return (alarms.groupBy("block", utc_day(F.col("event_ts")).alias("day"), "mode")
            .agg(F.count(F.lit(1)).alias("n_alarms"), F.count_distinct("card_id").alias("n_cards")))


def unseen_monitored_cards(cards: DataFrame, observations: DataFrame, sightings: DataFrame) -> DataFrame:
    """Monitored registry cards with no observation, with their sighting counts."""
    monitored = cards.where(F.col("card_class") == 0).select("card_id").distinct()
    seen = observations.select("card_id").distinct()
    unseen = monitored.join(seen, "card_id", "left_anti")
    counts = sightings.groupBy("card_id").agg(F.count(F.lit(1)).alias("n_sightings"))
    return (unseen.join(counts, "card_id", "left")
            .select("card_id", F.coalesce("n_sightings", F.lit(0)).cast("bigint").alias("n_sightings")))


def interval_sweep(decoded: DataFrame, cards: DataFrame, gateways: DataFrame,
                   intervals: tuple[int, ...] = (60, 600, 3600, 86400)) -> DataFrame:
    """Late rows, crossings and alarms under each batch length, in one pass.

    Every observation is repeated once per interval (a fixed, short list)
    and re-bucketed; the interval becomes part of every key, so the ordered
    steps run once for all intervals. A batch's collapse emits one alarm when
    its first and last crossing share a direction, else two.
    """
    spark = decoded.sparkSession
    scope = ("interval_s",)
    observations = (monitored_sightings(card_sightings(decoded), cards, gateways)
                    .withColumn("interval_s", F.explode(F.array(*[F.lit(i) for i in intervals])))
                    .withColumn("batch_id", bucket(F.col("arrival_ts"), F.col("interval_s"))))
    late = flag_late(observations, scope).where("is_late").groupBy("interval_s").agg(
        F.count(F.lit(1)).alias("n_late"))
    crossings = zone_crossings(position_state(observations, scope), scope)
    per_interval = crossing_bounds(crossings, scope).groupBy("interval_s").agg(
        F.sum("n_crossings").alias("n_crossings"),
        F.sum(F.when(F.col("first_mode") == F.col("last_mode"), 1).otherwise(2)).cast("bigint").alias("n_alarms"))
    every = spark.createDataFrame([(i,) for i in intervals], "interval_s int")
    return (every.join(late, "interval_s", "left").join(per_interval, "interval_s", "left")
            .select("interval_s", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_late", "n_crossings", "n_alarms")]))


def time_outside_daily(outings: DataFrame) -> DataFrame:
    """Seconds each monitored card spent outside each block per UTC day.

    Closed outings (a Leave followed by an Enter no earlier than it) are cut
    at midnight UTC; each piece adds its seconds to its day. Open outings,
    and outings whose return precedes the leave because of arrival order,
    add nothing. Columns: card_id, block, day, n_outings (outings touching
    the day), seconds_outside.
    """
    from carewatch.functions.timecols import utc_day
    closed = outings.where(F.col("returned_ts").isNotNull() & (F.col("duration_s") >= 0))
    days = closed.withColumn("day", F.explode(F.sequence(utc_day(F.col("left_ts")), utc_day(F.col("returned_ts")))))
    day_start = F.unix_date("day").cast("bigint") * F.lit(86400)
    start = F.greatest(F.unix_seconds("left_ts"), day_start)
    end = F.least(F.unix_seconds("returned_ts"), day_start + F.lit(86400))
    return (days.groupBy("card_id", "block", "day")
            .agg(F.count(F.lit(1)).alias("n_outings"), F.sum(end - start).cast("bigint").alias("seconds_outside")))
