"""Alerts on orders that are not paid in time, with timers and keyed state of Spark's own.

The state of a key is one product's orders by one user in one stretch of time, and
the payments that can settle them, so even a user with a third of all events is
shared out.  A timer goes off when the time to pay has passed, also if the
user sends nothing more; another one clears the state once no order or payment
of the stretch is expected any more.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickflow.functions.windows import floor_to, millis_to_ts
from clickflow.plans.app_events import app_events

#: States of an order, in the only order in which they can follow each other.
NEW, WAITING, ALERTED, PAID = -1, 0, 1, 2
KEY = ["uid", "product", "stretch"]
CHANGES = "uid string, product string, order_time long, state int"

# Spark sets the state up in a Python process that does not get the session's Python files,
# so the processor is sent whole and not as a name to import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnpaidOrders(StatefulProcessor):
    """Puts out each change of an order: waiting, alerted, paid.  Orders paid when they arrive give no row."""

    def __init__(self, within_ms: int, keep_ms: int):
        self.within_ms, self.keep_ms = within_ms, keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", "orders array<long>, states array<int>, payments array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        # Every call to the state or to a timer is a message to Spark and back, so only the needed ones are made.
        if self.known.exists():
            times, states, paid_at = self.known.get()
        else:
            times, states, paid_at = [], [], []
            self.handle.registerTimer(key[2] + self.keep_ms)
        orders, payments = dict(zip(times, states)), set(paid_at)
        for row in rows:
            if row.event == "pay":
                payments.add(row.time)
            else:
                orders.setdefault(row.time, NEW)
        if (len(orders), len(payments)) == (len(times), len(paid_at)):
            return
        paid_at = sorted(payments)
        for order, state in sorted(orders.items()):
            if state == PAID:
                continue
            due = order + self.within_ms
            next_payment = bisect_left(paid_at, order)
            if next_payment < len(paid_at) and paid_at[next_payment] <= due:
                orders[order] = PAID
            elif state == NEW:
                late = due < timerValues.getCurrentWatermarkInMs()
                orders[order] = ALERTED if late else WAITING
                if not late:
                    self.handle.registerTimer(due + 1)
            if orders[order] != state and (state, orders[order]) != (NEW, PAID):
                yield Row(uid=key[0], product=key[1], order_time=order, state=orders[order])
        self.known.update((list(orders), list(orders.values()), paid_at))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        expired = expiredTimerInfo.getExpiryTimeInMs()
        if expired >= key[2] + self.keep_ms:
            self.known.clear()
        elif held := self.known.get():
            # The order stays waiting in the state: its only timer is used up, so there is no second alert.
            order = expired - self.within_ms - 1
            if dict(zip(held[0], held[1])).get(order) == WAITING:
                yield Row(uid=key[0], product=key[1], order_time=order, state=ALERTED)


def order_changes(log: DataFrame, within_ms: int = 900_000, keep_ms: int = 31_536_000_000) -> DataFrame:
    """Changes of orders (``CHANGES``) from a stream of the event log.

    An order is paid in time by a payment of the same user for the same product up
    to ``within_ms`` later.  An event counts however late it comes, up to
    ``keep_ms``; then its stretch's state is cleared.
    """
    used = (app_events(log).where(F.col("event").isin("order", "pay") & F.col("uid").isNotNull()
                                  & F.col("time").isNotNull() & F.col("product").isNotNull())
            .withColumn("at", millis_to_ts("time")).withWatermark("at", "0 seconds"))
    own = floor_to("time", within_ms)
    # A payment can settle orders of its own stretch and of the one before.
    stretches = F.when(F.col("event") == "pay", F.array(own, own - within_ms)).otherwise(F.array(own))
    # Without the watermarked column Spark leaves late rows in.
    return (used.select("uid", "product", "event", "time", F.explode(stretches).alias("stretch"))
            .groupBy(*KEY).transformWithState(UnpaidOrders(within_ms, keep_ms), CHANGES, "Append", "EventTime"))


def unpaid(changes: DataFrame) -> DataFrame:
    """Orders that have not been paid in time so far; one state only ever follows the lower ones."""
    return (changes.groupBy("uid", "product", "order_time").agg(F.max("state").alias("state"))
            .where(F.col("state") < PAID).select("uid", "product", "order_time"))
