"""How audiences respond: devices by country, language and number of shows, and people behind placements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.dims import UNKNOWN, dim
from adloom.operators.components import connected_components
from adloom.operators.identity import identity_links
from adloom.session import materialize


def _kinds() -> tuple:
    return F.count_if(F.col("kind") == "show").alias("shows"), F.count_if(F.col("kind") == "click").alias("clicks")


def usual_states(audit: DataFrame, keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """The country and the language that most snapshot rows of a device have: ``keys, country, language``.

    ``audit`` comes from ``operators.profiles.country_audit``.  The two are chosen by themselves; ``unknown``
    only wins if there is no other value, and of equally frequent values the smallest does.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("name"), F.col(source).alias("value")) for c, source in (("country", "ip_country"), ("language", "language"))))
    counts = audit.select(*keys, F.explode(pairs).alias("held")).groupBy(*keys, "held").agg(F.count("*").alias("n"))
    rank = F.struct((F.col("held.value") == UNKNOWN).alias("last"), (-F.col("n")).alias("rarity"), F.col("held.value").alias("value"))
    usual = [F.min(F.when(F.col("held.name") == c, rank))["value"].alias(c) for c in ("country", "language")]
    return counts.groupBy(*keys).agg(*usual)


def audience_performance(events: DataFrame, states: DataFrame) -> DataFrame:
    """Devices, shows, clicks and click-through rate by the country and language of the device.

    ``states`` has one row for each device (``usual_states``); others count as ``unknown``.
    """
    counts = events.groupBy("device_id").agg(*_kinds())
    placed = counts.join(states, "device_id", "left")
    names = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("country", "language")]
    sums = placed.groupBy(*names).agg(F.count("*").alias("devices"), F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"))
    return sums.select("*", F.try_divide("clicks", "shows").cast("double").alias("ctr"))


def show_frequency_response(events: DataFrame) -> DataFrame:
    """For each day, product and number of shows: the devices that got so many, and how they clicked.

    ``events`` are server events with ``app_product``.  Devices that only clicked have 0 shows.
    """
    counts = events.groupBy(F.to_date("event_hour").alias("day"), "app_product", "device_id").agg(*_kinds())
    by_shows = counts.groupBy("day", "app_product", "shows").agg(
        F.count("*").alias("devices"), F.count_if(F.col("clicks") > 0).alias("clicking_devices"), F.sum("clicks").alias("clicks")
    )
    return by_shows.select("*", F.try_divide("clicks", F.col("shows") * F.col("devices")).cast("double").alias("ctr"))


def people_reach(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Shows, advertising ids and people that each placement reached per day.

    Identifiers that stand on one line, or are joined by a chain of lines, belong to one person.  ``hits``
    comes from ``sources.tracking.tracking_hits``, ``requests`` has ``uid, gaid, aid`` of other requests.
    A show without identifiers reaches nobody that can be told apart.
    """
    lines = requests.select("uid", "gaid", "aid").unionByName(hits.select("gaid", "aid"), allowMissingColumns=True)
    people = connected_components(identity_links(lines)).select("node", F.col("component").alias("person"))
    shows = hits.where("kind = 'show'").groupBy(F.to_date("event_hour").alias("day"), dim(F.col("oid")).alias("oid"), "gaid", "aid").agg(F.count("*").alias("shows"))
    known = [F.when(F.col(c) != "", F.concat(F.lit(f"{c}:"), F.col(c))) for c in ("gaid", "aid")]
    met = shows.withColumn("node", F.coalesce(*known)).join(people, "node", "left")
    return met.groupBy("day", "oid").agg(
        F.sum("shows").alias("shows"), F.count_distinct(F.when(F.col("gaid") != "", F.col("gaid"))).alias("gaids"), F.count_distinct("person").alias("people")
    )


def device_retention(events: DataFrame) -> DataFrame:
    """How many of the devices that a product first reached on a day are active on each later day.

    ``events`` are server events with ``app_product``.  Every day on which the product has an active device
    is listed for each earlier first day, also if nobody came back.
    """
    active = events.select("app_product", "device_id", F.to_date("event_hour").alias("active_day")).distinct()
    # A device has one row a day, so its days fit in a list.
    devices = active.groupBy("app_product", "device_id").agg(F.min("active_day").alias("first_day"), F.collect_list("active_day").alias("days"))
    seen = devices.select("app_product", "first_day", F.explode("days").alias("active_day"))
    counts = seen.groupBy("app_product", "first_day", "active_day").agg(F.count("*").alias("active_devices"))
    days = counts.groupBy("app_product").agg(F.collect_set("active_day").alias("days"))
    first = counts.where("first_day = active_day").select("app_product", "first_day", F.col("active_devices").alias("devices"))
    grid = first.join(days, "app_product").select("app_product", "first_day", "devices", F.explode("days").alias("active_day")).where("active_day >= first_day")
    back = F.coalesce("active_devices", F.lit(0).cast("long"))
    return grid.join(counts, ["app_product", "first_day", "active_day"], "left").select(
        "app_product", "first_day", "active_day", "devices", back.alias("active_devices"), (back / F.col("devices")).alias("retention")
    )


def placement_audience_overlap(events: DataFrame, block: int = 256) -> DataFrame:
    """The devices that every two placements share, for pairs that share any.

    ``events`` are server events.  Devices that saw the same placements are counted as one set, so pairs
    are formed once for each set.  A long set is cut into blocks that meet the placements behind them in
    tasks of their own; a device that saw everything thus makes no task of unusual size.
    """
    seen = events.where((F.col("kind") == "show") & (F.col("oid") != UNKNOWN)).select("device_id", "oid").distinct()
    devices = seen.groupBy("device_id").agg(F.sort_array(F.collect_list("oid")).alias("oids"))
    # A device has one set, so its smallest device names a set.
    sets = materialize(devices.groupBy("oids").agg(F.min("device_id").alias("set"), F.count("*").alias("devices")), "audience_sets")
    members = sets.select("set", "devices", F.posexplode("oids").alias("place", "oid"))
    first = members.select("set", "devices", F.floor(F.col("place") / block).alias("block"), F.col("place").alias("place_a"), F.col("oid").alias("oid_a"))
    blocks = F.sequence(F.lit(0).cast("long"), F.floor(F.col("place") / block))
    second = members.select("set", F.explode(blocks).alias("block"), F.col("place").alias("place_b"), F.col("oid").alias("oid_b"))
    pairs = first.join(second, ["set", "block"]).where("place_a < place_b").groupBy("oid_a", "oid_b").agg(F.sum("devices").alias("shared_devices"))
    sizes = members.groupBy("oid").agg(F.sum("devices").alias("devices"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("oid").alias(f"oid_{side}"), F.col("devices").alias(f"devices_{side}")), f"oid_{side}")
    overlap = F.col("shared_devices") / F.least("devices_a", "devices_b")
    return pairs.select("oid_a", "oid_b", "devices_a", "devices_b", "shared_devices", overlap.alias("overlap"))
