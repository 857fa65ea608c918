"""Reports on speed-reducer requests: crashes around them, what installed ones changed, and the backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.plans.facts import dated_crash_locations

#: Metres in one degree of latitude.
DEGREE = 111195.0


def crashes_around_requests(located_requests: DataFrame, staged_crashes: DataFrame) -> DataFrame:
    """Distinct crashes at each request's location in the 12 months before and after its day.

    Crashes are counted per location and day before they meet the requests, so
    a match costs as much as there are days, not crashes.  A crash recorded
    under several dates counts once per period: at its first date there.
    """
    place = ["street", "zipcode", "borough"]
    seen = (dated_crash_locations(staged_crashes).where(F.col("collision_id").isNotNull())
            .select(*place, "collision_id", F.to_date("crash_datetime").alias("day")).distinct())
    same_crash = Window.partitionBy(*place, "collision_id").orderBy("day")
    days = (seen.withColumn("earlier", F.lag("day").over(same_crash))
            .groupBy(*place, F.year("day").alias("year"), "day", "earlier").agg(F.count(F.lit(1)).alias("n")))

    asked = F.col("requestdate")
    year_before, year_after = F.add_months(asked, -12), F.add_months(asked, 12)

    def crashes_from(first: Column, last: Column) -> Column:
        new = F.col("earlier").isNull() | (F.col("earlier") < first)
        return F.sum(F.when(F.col("day").between(first, last) & new, F.col("n")).otherwise(0))

    found = (located_requests.select(*place, "requestdate").distinct()
             .withColumn("year", F.explode(F.sequence(F.year(year_before), F.year(year_after))))
             .join(days, [*place, "year"]).groupBy(*place, "requestdate")
             .agg(crashes_from(year_before, F.date_sub(asked, 1)).alias("before"),
                  crashes_from(F.date_add(asked, 1), year_after).alias("after")))
    return located_requests.join(found, [*place, "requestdate"], "left").select(
        "requestid", "requestdate", *place, "approved_speed_reducers", "denied_speed_reducers",
        F.coalesce("before", F.lit(0)).cast("long").alias("crashes_before"),
        F.coalesce("after", F.lit(0)).cast("long").alias("crashes_after"))


def backlog_by_month(staged_requests: DataFrame) -> DataFrame:
    """Requests received, resolved and left open at the end of every month, per borough.

    A request is resolved when it was installed or closed, whichever came first,
    but never before it was received.
    """
    received = F.to_date("date_added")
    done = F.to_date(F.least("installation_date", "closed_date"))
    resolved = F.when(done.isNotNull(), F.greatest(done, received))
    events = (staged_requests.where(F.col("borough").isNotNull() & F.col("date_added").isNotNull())
              .select("borough", F.posexplode(F.array(F.trunc(received, "month"), F.trunc(resolved, "month")))
                      .alias("event", "start")).where(F.col("start").isNotNull()))
    monthly = events.groupBy("borough", "start").agg(F.count_if(F.col("event") == 0).alias("received"),
                                                     F.count_if(F.col("event") == 1).alias("resolved"))
    last = monthly.agg(F.max("start")).scalar()
    months = (monthly.groupBy("borough").agg(F.min("start").alias("first")).withColumn("last", last)
              .select("borough", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("start")))
    filled = months.join(monthly, ["borough", "start"], "left").fillna(0, ["received", "resolved"])
    so_far = Window.partitionBy("borough").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("borough", F.year("start").alias("year"), F.month("start").alias("month"), "received",
                         "resolved", F.sum(F.col("received") - F.col("resolved")).over(so_far).alias("open_at_end"))


def _on_earth(latitude: str, longitude: str) -> Column:
    return (F.abs(latitude) <= 89) & (F.abs(longitude) <= 180)


def _cells_along(size: float, radius: float) -> Column:
    """Grid cells within ``radius`` metres of a segment, which is cut into pieces of a cell's length."""
    ends = ("from_latitude", "to_latitude"), ("from_longitude", "to_longitude")
    margin = radius * 1.001 / DEGREE
    margins = F.lit(margin), margin / F.cos(F.radians("from_latitude"))
    pieces = F.greatest(F.lit(1), *[F.ceil(F.abs(F.col(b) - F.col(a)) / size) for a, b in ends]).cast("int")

    def cells(piece: Column, axis: int) -> Column:
        a, b = map(F.col, ends[axis])
        one, other = a + (b - a) * piece / pieces, a + (b - a) * (piece + 1) / pieces
        return F.sequence(F.floor((F.least(one, other) - margins[axis]) / size),
                          F.floor((F.greatest(one, other) + margins[axis]) / size))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.flatten(F.transform(
        cells(i, 0), lambda row: F.transform(cells(i, 1), lambda column: _cell(F.lit(0), row, column)))))))


def _cell(level: Column, row: Column, column: Column) -> Column:
    """Key of a grid cell; cells double in size with each level."""
    return F.xxhash64(level.cast("int"), row.cast("long"), column.cast("long"))


def _box(radius: float) -> list[tuple[Column, Column]]:
    """Bounds in latitude and longitude of all that lies within ``radius`` metres of a segment."""
    margin = radius * 1.001 / DEGREE
    margins = F.lit(margin), margin / F.abs(F.cos(F.radians("from_latitude")))
    return [(F.least(f"from_{axis}", f"to_{axis}") - m, F.greatest(f"from_{axis}", f"to_{axis}") + m)
            for axis, m in zip(("latitude", "longitude"), margins)]


def _box_level(size: float, radius: float) -> Column:
    """The level at which a segment's box is no wider than a cell."""
    widest = F.greatest(*[high - low for low, high in _box(radius)])
    return F.least(F.lit(1023), F.greatest(F.lit(0), F.ceil(F.log2(widest / size)))).cast("int")


def _cells_of_box(size: float, radius: float) -> Column:
    """The few cells of its ``level`` that a segment's box touches."""
    rows, columns = (F.array_distinct(F.array(*[F.floor(end / (size * F.pow(F.lit(2.0), "level"))) for end in ends]))
                     for ends in _box(radius))
    return F.flatten(F.transform(rows, lambda row: F.transform(columns, lambda column: _cell(F.col("level"), row, column))))


def speed_reducer_effect(staged_requests: DataFrame, staged_crashes: DataFrame, radius: float = 50.0) -> DataFrame:
    """Distinct crashes within ``radius`` metres of each installed speed reducer, 12 months before and after.

    Crashes meet segments through cells of a grid and their year.  Those at the same
    point and day are added up first, so a point shared by many costs little;
    only crashes recorded at several points or days are told apart by their id.
    Segments with an end off the map, as projected coordinates give, are met through
    larger cells that hold each of them whole.
    """
    numbers = ("from_latitude", "from_longitude", "to_latitude", "to_longitude")
    installed = staged_requests.where(F.col("installation_date").isNotNull())
    for c in numbers:
        installed = installed.where(F.abs(c) < float("inf"))
    installed = installed.select("line_no", "request_id", "borough", *numbers, F.to_date("installation_date").alias("installed"))

    size = max(0.002, 4 * radius / DEGREE)
    seen = staged_crashes.where(F.col("crash_datetime").isNotNull() & F.col("collision_id").isNotNull()
                                & (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))).select(
        "collision_id", "latitude", "longitude", F.to_date("crash_datetime").alias("day")).distinct()
    records = seen.groupBy("collision_id").agg(F.count(F.lit(1)).alias("records"),
                                               F.min(F.struct("latitude", "longitude", "day")).alias("at"))
    once = records.where("records = 1").groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    moved = seen.join(records.where("records > 1"), "collision_id", "left_semi")
    crashes = (once.select(F.lit(None).cast("long").alias("crash"), "at.*", "n")
               .unionByName(moved.select(F.col("collision_id").alias("crash"), "latitude", "longitude", "day",
                                         F.lit(1).cast("long").alias("n")))
               .withColumn("year", F.year("day")))

    year_before, year_after = F.add_months("installed", -12), F.add_months("installed", 12)
    on_map = _on_earth(*numbers[:2]) & _on_earth(*numbers[2:])
    segments = installed.where(on_map).select("line_no", "installed", *numbers, F.explode(_cells_along(size, radius)).alias("cell"))
    off_map = installed.where(~on_map).withColumn("level", _box_level(size, radius))
    # At most one level for each power of two.
    levels = {r.level for r in off_map.select("level").distinct().collect()}
    if levels:
        segments = segments.union(off_map.select("line_no", "installed", *numbers, F.explode(_cells_of_box(size, radius))))
    segments = segments.withColumn("year", F.explode(F.sequence(F.year(year_before), F.year(year_after))))
    crashes = crashes.withColumn("cell", F.explode(F.array(*[_cell(F.lit(level), *[
        F.floor(F.col(c) / (size * 2.0 ** level)) for c in ("latitude", "longitude")]) for level in sorted(levels | {0})])))

    def metres(latitude: str, longitude: str) -> tuple[Column, Column]:
        return ((F.col(latitude) - F.col("from_latitude")) * DEGREE,
                (F.col(longitude) - F.col("from_longitude")) * DEGREE * F.cos(F.radians("from_latitude")))

    (up, right), (end_up, end_right) = metres("latitude", "longitude"), metres("to_latitude", "to_longitude")
    length = end_up * end_up + end_right * end_right
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (up * end_up + right * end_right) / length))).otherwise(0.0)
    distance = F.hypot(up - along * end_up, right - along * end_right)
    before = F.col("day").between(year_before, F.date_sub("installed", 1))
    after = F.col("day").between(F.date_add("installed", 1), year_after)

    def crashes_in(period: Column) -> Column:
        return (F.coalesce(F.sum(F.when(period & F.col("crash").isNull(), F.col("n"))), F.lit(0))
                + F.count_distinct(F.when(period, F.col("crash"))))

    near = (segments.join(crashes, ["cell", "year"]).where((before | after) & (distance <= radius)).groupBy("line_no")
            .agg(crashes_in(before).alias("before"), crashes_in(after).alias("after")))
    return installed.join(near, "line_no", "left").select(
        "line_no", "request_id", "borough", "installed", F.coalesce("before", F.lit(0)).cast("long").alias("crashes_before"),
        F.coalesce("after", F.lit(0)).cast("long").alias("crashes_after"))
