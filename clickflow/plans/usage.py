"""Reports on how people use the app: funnels, visits, retention, rolling users.

Every report takes the raw event log or the typed table that ingestion writes.
Users and devices can hold any share of the log (an anonymous uid is shared by
many devices), so events are added up per slot of time before a user's are put
in order, or the order is cut into blocks (``operators.prefix.running``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.windows import floor_to, ts_to_millis
from clickflow.operators.parsing import REASON, parse_app_events
from clickflow.operators.prefix import running
from clickflow.operators.ranking import top_n
from clickflow.plans.app_events import app_events, is_startup
from clickflow.session import read_table, written

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
#: Milliseconds of event time that one task takes of a busy user or device.
TIME_BLOCK = 1 << 22

#: Steps of a purchase, in order.
FUNNEL = ("browse", "cart", "order", "pay")


def purchase_funnel(log: DataFrame, steps=FUNNEL, within_ms: int = DAY_MS) -> DataFrame:
    """Users per category who took the first 1, 2, ... of ``steps`` one after another.

    Each step must be later than the one before, the last at most ``within_ms``
    after the first.  Every event carries the latest first step of a chain that
    it completes: if that chain is too long, so are all others.  A chain ends in
    the stretch of ``within_ms`` that it begins in or in the next one, so a user's
    events are read stretch by stretch, each with the one before it, and at most
    one row per millisecond.
    """
    stretch = F.floor(F.col("time") / within_ms)
    moments = (app_events(log).where(F.col("uid").isNotNull() & F.col("time").isNotNull()
                                     & F.col("category").isNotNull() & F.col("event").isin(*steps))
               .groupBy("uid", "category", "time")
               .agg(*[F.max(F.col("event") == step).alias(f"is_{i}") for i, step in enumerate(steps)])
               .withColumn("stretch", F.explode(F.array(stretch, stretch + 1))))
    earlier = (Window.partitionBy("uid", "category", "stretch").orderBy("time")
               .rowsBetween(Window.unboundedPreceding, -1))
    chains = moments.withColumn("start_0", F.when(F.col("is_0"), F.col("time")))
    for i in range(1, len(steps)):
        chains = chains.withColumn(f"start_{i}", F.when(F.col(f"is_{i}"), F.max(f"start_{i - 1}").over(earlier)))
    taken = F.greatest(*[F.when(F.col("time") - F.col(f"start_{i}") <= within_ms, i + 1) for i in range(len(steps))])
    furthest = chains.groupBy("uid", "category").agg(F.max(taken).alias("furthest")).where("furthest >= 1")
    counts = [F.struct(F.lit(i + 1).alias("step"), F.lit(step).alias("event"), F.col(f"users_{i}").alias("users"))
              for i, step in enumerate(steps)]
    return (furthest.groupBy("category")
            .agg(*[F.count_if(F.col("furthest") > i).alias(f"users_{i}") for i in range(len(steps))])
            .select("category", F.inline(F.array(*counts))))


def app_sessions(log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Visits of each device with their length, events and different products.

    A visit goes on until the device is silent for more than ``gap_ms``.  Events of
    one slot of that length always belong together, so they are added up first,
    and only a device's slots are put in order.
    """
    slots = (app_events(log).where(F.col("device").isNotNull() & F.col("time").isNotNull())
             .groupBy("device", floor_to("time", gap_ms).alias("slot"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("events"),
                  F.collect_set("product").alias("products")))
    in_order = Window.partitionBy("device").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    return (slots.withColumn("begins", F.when(begins, F.col("first")))
            .withColumn("session_start", F.max("begins").over(in_order))
            .groupBy("device", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("events").alias("events"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("products")))).cast("bigint").alias("products"))
            .select("device", "session_start", "session_end", "events", "products"))


def concurrent_visits(log: DataFrame) -> DataFrame:
    """Most visits under way at one moment of each hour, and the first such moment.

    A visit adds one at its start and takes one away after its end.  A change of
    nothing at each full hour within it carries its count into that hour.
    """
    hours = F.sequence(floor_to("session_start", HOUR_MS) + HOUR_MS, floor_to("session_end", HOUR_MS), F.lit(HOUR_MS))
    goes_on = floor_to("session_start", HOUR_MS) < floor_to("session_end", HOUR_MS)
    changes = F.concat(
        F.array(F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")),
                F.struct((F.col("session_end") + 1).alias("at"), F.lit(-1).alias("change"))),
        F.when(goes_on, F.transform(hours, lambda h: F.struct(h.alias("at"), F.lit(0).alias("change"))))
        .otherwise(F.array()))
    moments = app_sessions(log).select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change"))
    level = running(moments, "at", (), {"visits": ("sum", "change")}, block_width=TIME_BLOCK)
    return (level.where("visits > 0").groupBy(floor_to("at", HOUR_MS).alias("hour_start"))
            .agg(F.max(F.struct("visits", (-F.col("at")).alias("back"))).alias("top"))
            .select("hour_start", F.col("top.visits").alias("peak"), (-F.col("top.back")).alias("peak_at")))


#: Products of one user that are paired with each other in one row.
PAIRED = 512


def _product_parts(tasks: int, uses: int, pairs: float, products: int) -> int:
    """Parts that the products are cut into when ``tasks`` tasks pair them, each for one part and a group of users.

    Every part needs a copy of the users' lists (``uses`` numbers), and every group of users puts
    out a pair of products at most once, as three numbers.  The least sum of both wins, among
    the cuts that leave at most a tenth of the tasks idle.
    """
    different = products * (products - 1) / 2
    return min((parts for parts in range(1, tasks + 1) if tasks % parts <= tasks // 10),
               key=lambda parts: parts * uses + 3 * min(pairs, tasks // parts * different))


def related_products(log: DataFrame, n: int = 3) -> DataFrame:
    """For each product the ``n`` others that most of its users also used.

    Products are numbered in order of name, so pairs are short and ties are settled
    by number.  A user's products are cut into runs, and pairs of runs are the unit
    of work, so a user of very many products is shared out over tasks.  Pairs are
    added up before they are shuffled.  Where many users share the same pairs, a task
    takes only a part of the products, so that few tasks put out the same pair.
    """
    used = written(app_events(log).where(F.col("uid").isNotNull() & F.col("product").isNotNull())
                   .select("uid", "product").distinct(), "used-products")
    names = written(used.groupBy("product").agg(F.count(F.lit(1)).alias("users")).orderBy("product")
                    .withColumn("number", F.monotonically_increasing_id()), "products")
    tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = used.groupBy("uid").agg(F.count(F.lit(1)).cast("double").alias("uses")).agg(
        F.sum("uses").alias("uses"), F.sum(F.col("uses") * (F.col("uses") - 1) / 2).alias("pairs")).first()
    parts = _product_parts(tasks, size.uses or 0, size.pairs or 0, names.count())
    groups = tasks // parts

    place = F.row_number().over(Window.partitionBy("uid").orderBy("number"))
    placed = used.join(names, "product").select("uid", "number", F.floor((place - 1) / PAIRED).alias("run"))
    products = F.sort_array(F.collect_list("number")).alias("products")
    left = placed.groupBy("uid", "run", F.pmod("number", F.lit(parts)).alias("part")).agg(products).alias("l")
    right = placed.groupBy("uid", "run").agg(products).alias("r")
    # The few rows here become very many, so they are dealt out by number, not by size.
    group = F.pmod(F.hash("l.uid", "l.run", "r.run"), F.lit(groups))
    shared = (left.join(right, (F.col("l.uid") == F.col("r.uid")) & (F.col("l.run") <= F.col("r.run")))
              .select((F.col("part") * groups + group).cast("int").alias("task"),
                      F.col("l.products").alias("products"), F.col("r.products").alias("others"))
              .repartitionById(tasks, "task")
              .select(F.explode("products").alias("a"), "others")
              .select("a", F.explode("others").alias("b")).where("a < b")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    both = shared.select(F.inline(F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("other"), "shared"),
                                          F.struct(F.col("b").alias("number"), F.col("a").alias("other"), "shared"))))
    best = top_n(both, ["number"], [F.desc("shared"), F.asc("other")], n)
    related = names.select(F.col("number").alias("other"), F.col("product").alias("related"))
    return best.join(names, "number").join(related, "other").select(
        "product", F.col("rnk").cast("int").alias("rnk"), "related", "shared", (F.col("shared") / F.col("users")).alias("share"))


def _dated(log: DataFrame) -> DataFrame:
    """Events whose time lies in the years 1970 to 9999, with their UTC ``day``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time") / DAY_MS).cast("int"))
    return app_events(log).where(F.col("time").between(0, 253_402_300_799_999)).withColumn("day", day)


def daily_usage_cube(log: DataFrame) -> DataFrame:
    """Events, launches and users per day for each combination of os, province and channel.

    ``level`` says which of the three are totalled over: 4 for os, 2 for province,
    1 for channel.  A null in a column that is not totalled is a missing value.
    Rows are reduced per user before they are copied to the eight levels.
    """
    kept = ["os", "province", "channel"]
    per_user = (_dated(log).groupBy("day", *kept, "uid")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_startup()).alias("launches")))
    levels = [["day", *[c for i, c in enumerate(kept) if not level >> (2 - i) & 1]] for level in range(8)]
    return (per_user.groupingSets([[F.col(c) for c in level] for level in levels], "day", *kept)
            .agg(F.grouping_id("day", *kept).cast("int").alias("level"), F.sum("events").alias("events"),
                 F.sum("launches").alias("launches"), F.count_distinct("uid").alias("users"))
            .select("day", "level", *kept, "events", "launches", "users"))


def new_user_retention(log: DataFrame) -> DataFrame:
    """How many of the users who joined on a day were active 0, 1, ... days later.

    A user joins with the earliest launch that is marked as a new user's.
    """
    joins = F.min(F.when(is_startup() & (F.col("nu") == 1), F.col("day")))
    days = _dated(log).where(F.col("uid").isNotNull()).groupBy("uid", "day").agg(joins.alias("join_day"))
    with_join = days.withColumn("join_day", F.min("join_day").over(Window.partitionBy("uid")))
    active = (with_join.where("day >= join_day").groupBy("join_day", F.date_diff("day", "join_day").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active")))
    joined = F.max(F.when(F.col("day_number") == 0, F.col("active"))).over(Window.partitionBy("join_day"))
    return (active.withColumn("joined", joined)
            .select("join_day", "day_number", "joined", "active", (F.col("active") / F.col("joined")).alias("share")))


def active_users_rolling(log: DataFrame, spans=(("users_24h", 24), ("users_7d", 168))) -> DataFrame:
    """Different users of each hour and of the longer ``spans`` of hours that end with it.

    An hour in which a user is active counts for a span until the span has passed
    or the user's next active hour takes over, so users are added and taken away
    once per active hour, however long the spans are.
    """
    hours = (app_events(log).where(F.col("uid").isNotNull() & F.col("time").isNotNull())
             .select("uid", floor_to("time", HOUR_MS).alias("hour")).distinct()
             .withColumn("next", F.lead("hour").over(Window.partitionBy("uid").orderBy("hour"))))
    arrive = F.struct("hour", F.lit(1).alias("now"), *[F.lit(1).alias(name) for name, _ in spans])
    leave = [F.struct(F.least(F.col("hour") + length * HOUR_MS, "next").alias("hour"), F.lit(0).alias("now"),
                      *[F.lit(-1 if other == name else 0).alias(other) for other, _ in spans]) for name, length in spans]
    names = [name for name, _ in spans]
    changes = (hours.select(F.inline(F.array(arrive, *leave))).groupBy("hour")
               .agg(F.sum("now").alias("users_1h"), *[F.sum(name).alias(f"{name}_change") for name in names]))
    totals = running(changes, "hour", (), {name: ("sum", f"{name}_change") for name in names}, block_width=1 << 36)
    return totals.where("users_1h > 0").select(F.col("hour").alias("hour_start"), "users_1h", *names)


def payments_by_channel(log: DataFrame) -> DataFrame:
    """Launches per channel, and payments of users whose latest launch before came through it.

    Re-sent lines count once.  A payment without an earlier launch counts for the
    null channel, with those whose launch names none.
    """
    once = log.groupBy("line").agg(F.min("log_seq").alias("log_seq")) if "line" in log.columns else log
    pays = F.col("event") == "pay"
    used = (app_events(once).where(F.col("uid").isNotNull() & F.col("time").isNotNull() & (is_startup() | pays))
            .select("uid", "time", pays.cast("int").alias("pays"), "log_seq",
                    F.when(is_startup(), F.struct("time", "log_seq", "channel")).alias("launch")))
    credited = running(used, ["time", "pays", "log_seq"], ["uid"], {"latest": ("max", "launch")}, block_width=TIME_BLOCK)
    paid = F.col("pays") == 1
    return (credited.groupBy(F.col("latest.channel").alias("channel"))
            .agg(F.count_if(~paid).alias("launches"), F.count_if(paid).alias("payments"),
                 F.count_distinct(F.when(paid, F.col("uid"))).alias("payers")))


def app_log_delay_report(log: DataFrame) -> DataFrame:
    """Lines, bad lines, re-sent lines and the delays of events, per collector file.

    Re-sent lines of a file are those that are not the first with their text.
    Delays are counted per value and the counts added up in order of delay, so the
    median is exact without sorting a file's rows.
    """
    parsed = parse_app_events(log)
    delay = ts_to_millis("arrived_at") - F.col("time")
    delays = (parsed.select("source_file", F.col(REASON).isNotNull().alias("bad"),
                            F.when(F.col(REASON).isNull(), delay).alias("delay"))
              .groupBy("source_file", "delay")
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad")))
    first = (log.groupBy(F.sha2("line", 256)).agg(F.min_by("source_file", "log_seq").alias("source_file"))
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("first_lines")))
    timed = F.when(F.col("delay").isNotNull(), F.col("lines"))
    files = delays.groupBy("source_file").agg(
        F.sum("lines").alias("lines"), F.sum("bad").alias("bad"), F.coalesce(F.sum(timed), F.lit(0)).alias("timed"),
        F.max("delay").alias("max_ms"),
        F.coalesce(F.sum(F.when(F.col("delay") > 20_000, F.col("lines"))), F.lit(0)).alias("over_20s"))
    upto = running(delays.where("delay IS NOT NULL").select("source_file", "delay", "lines"), "delay", ["source_file"],
                   {"upto": ("sum", "lines")})
    quantiles = (upto.join(files.select("source_file", "timed"), "source_file").groupBy("source_file")
                 .agg(*[F.min(F.when(F.col("upto") * 100 >= F.col("timed") * share, F.col("delay"))).alias(name)
                        for name, share in (("median_ms", 50), ("p95_ms", 95))]))
    return (files.join(first, "source_file", "left").join(quantiles, "source_file", "left")
            .select("source_file", "lines", "bad", (F.col("lines") - F.coalesce("first_lines", F.lit(0))).alias("resent"),
                    "timed", "median_ms", "p95_ms", "max_ms", "over_20s"))


# --------------------------------------------------------------------------- jobs over a table folder

def _log(spark, data_dir):
    return read_table(spark, data_dir, "app_event_log")


def purchase_funnel_job(spark, data_dir):
    return purchase_funnel(_log(spark, data_dir))


def app_sessions_job(spark, data_dir):
    return app_sessions(_log(spark, data_dir))


def concurrent_visits_job(spark, data_dir):
    return concurrent_visits(_log(spark, data_dir))


def related_products_job(spark, data_dir):
    return related_products(_log(spark, data_dir))


def daily_usage_cube_job(spark, data_dir):
    return daily_usage_cube(_log(spark, data_dir))


def new_user_retention_job(spark, data_dir):
    return new_user_retention(_log(spark, data_dir))


def active_users_rolling_job(spark, data_dir):
    return active_users_rolling(_log(spark, data_dir))


def payments_by_channel_job(spark, data_dir):
    return payments_by_channel(_log(spark, data_dir))


def app_log_delay_report_job(spark, data_dir):
    return app_log_delay_report(_log(spark, data_dir))
