"""Station positions, sensor-to-station distances and the nearest station.

The nearest-station search never pairs every sensor with every station. Stations
are hashed into cubes of an Earth-centred grid; a sensor meets only the stations
of its own and the 26 neighbouring cubes. If the best of those is closer than one
cube edge (as a chord), no station outside can beat or tie it, so the answer is
exact. The first cubes are the largest of which none holds more than a few stations,
so a distant station doesn't make them coarser where most are. Sensors still open
move to a grid four times coarser, and the last grid has cubes wider than the Earth,
which settles everything.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanair.functions import EARTH_RADIUS_KM, haversine_km, unit_xyz
from urbanair.operators.joins import table_join
from urbanair.session import store_table
from urbanair.sources.catalogs import NETWORK_AVERAGE_ROAD

# Smallest edge of the first search cube in km, and the growth between levels.
MIN_CELL_KM = 0.5
CELL_GROWTH = 4.0
# Stations that the fullest cube of the first level may hold.
MAX_CELL_STATIONS = 4
_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))


def _neighbour_offsets() -> Column:
    """The 27 offsets (each axis -1, 0 or 1) as an array column, generated by rule."""
    return F.expr("transform(sequence(0, 26), i -> array(i div 9 - 1, (i div 3) % 3 - 1, i % 3 - 1))")


def locate_stations(air_stations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Stations whose ``road + ' ' + city`` is an address of the gazetteer, with its position.

    The network average never has a place. Matching is exact: case, accents and
    spaces matter.
    """
    stations = (air_stations.where(F.col("road") != NETWORK_AVERAGE_ROAD)
                .withColumn("address", F.concat(F.col("road"), F.lit(" "), F.col("city"))))
    return (table_join(stations, gazetteer.select("address", "lat", "lon"), "address", "inner")
            .select("station", "road", "city", "lat", "lon"))


def place_stations(stations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every row of ``stations`` with its address's position; null where the gazetteer has none, and for the network average."""
    address = F.when(F.col("road") != NETWORK_AVERAGE_ROAD, F.concat(F.col("road"), F.lit(" "), F.col("city")))
    return (table_join(stations.withColumn("address", address), gazetteer.select("address", "lat", "lon"), "address")
            .select("station", "road", "city", "lat", "lon"))


def unlocated_stations(air_stations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Station addresses the gazetteer cannot place; the network average is never listed."""
    stations = (air_stations.where(F.col("road") != NETWORK_AVERAGE_ROAD)
                .withColumn("address", F.concat(F.col("road"), F.lit(" "), F.col("city"))))
    return (table_join(stations, gazetteer.select("address"), "address", "left_anti")
            .select("station", "road", "city"))


def _segments(text: Column, length: Column, count: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of each of ``count`` pieces that a text of ``length`` characters is cut into."""
    starts = [F.floor(length * i / count).cast("int") for i in range(count + 1)]
    return [(starts[i] + 1, starts[i + 1] - starts[i]) for i in range(count)]


def _within_edits(typed: DataFrame, addresses: DataFrame, edits: int) -> DataFrame:
    """``typed, address, edits`` of all addresses within ``edits`` of a typed text.

    An address is cut into one piece more than there are edits, so at least one piece stands unchanged in
    the typed text, moved by no more than that many characters. Both sides meet on the address's length, the
    piece's number and its text; no text is compared with all addresses.
    """
    pieces = [F.struct(F.lit(i).alias("piece"), F.substring("address", start, size).alias("part"))
              for i, (start, size) in enumerate(_segments(F.col("address"), F.length("address"), edits + 1))]
    known = addresses.select("address", F.length("address").alias("length"), F.inline(F.array(*pieces)))
    shifts = F.sequence(F.lit(-edits), F.lit(edits))
    lengths = typed.select("typed", F.explode(shifts).alias("longer")).select(
        "typed", (F.length("typed") + F.col("longer")).alias("length")).where(F.col("length") >= 0)
    pieces = [F.struct(F.lit(i).alias("piece"), start.alias("start"), size.alias("size"))
              for i, (start, size) in enumerate(_segments(F.col("typed"), F.col("length"), edits + 1))]
    asked = (lengths.select("typed", "length", F.inline(F.array(*pieces)))
             .select("typed", "length", "piece", "start", "size", F.explode(shifts).alias("moved"))
             .where((F.col("start") + F.col("moved") >= 1) & (F.col("start") + F.col("moved") + F.col("size") <= F.length("typed") + 1))
             .select("typed", "length", "piece", F.substring("typed", F.col("start") + F.col("moved"), F.col("size")).alias("part")).distinct())
    return (asked.join(known, ["length", "piece", "part"]).select("typed", "address").distinct()
            .withColumn("edits", F.levenshtein("typed", "address", edits)).where(F.col("edits") >= 0))


def suggest_addresses(typed: DataFrame, gazetteer: DataFrame, limit: int = 5) -> DataFrame:
    """For each distinct ``typed`` text, the gazetteer address that needs the fewest edits to become it.

    Gives ``typed, address, edits, lat, lon``; ties go to the first address in byte order. If every address
    needs more than ``limit`` edits, all but ``typed`` are null. An edit inserts, deletes or replaces one
    character. Few edits are tried first, since then addresses are compared by longer, rarer pieces.
    """
    addresses = store_table(gazetteer.select("address", "lat", "lon").dropDuplicates(["address"]), "addresses")
    open_texts = store_table(typed.select("typed").where(F.col("typed").isNotNull()).distinct(), "typed_addresses")
    found, edits = [], min(1, limit)
    while True:
        best = (_within_edits(open_texts, addresses, edits).groupBy("typed")
                .agg(F.min(F.struct("edits", "address")).alias("best")).select("typed", "best.address", "best.edits"))
        found.append(store_table(best, "suggested_addresses"))
        open_texts = open_texts.join(found[-1], "typed", "left_anti")
        if edits == limit:
            break
        edits = min(2 * edits + 1, limit)
    for best in found:
        open_texts = open_texts.unionByName(best, allowMissingColumns=True)
    return open_texts.join(addresses, "address", "left").select("typed", "address", "edits", "lat", "lon")


def station_distances(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Every (sensor position, station) pair with its haversine distance in km.

    The result is by definition the product of both inputs, so pass the sensors of interest.
    """
    st = stations.select("station", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    return (positions.crossJoin(st)
            .select("id", "lat", "lon", "station",
                    haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")).alias("km")))


def _cells(cols, size: float) -> list:
    return [F.floor(c / size).cast("long") for c in cols]


def _first_cell_km(stations: DataFrame) -> float:
    """Edge of the largest cubes, of those tried, with at most ``MAX_CELL_STATIONS`` stations in each."""
    edges = [MIN_CELL_KM * 2 ** level for level in range(14)]
    edge = F.explode(F.array(*map(F.lit, edges)))
    cells = (stations.select("sx", "sy", "sz", edge.alias("edge"))
             .groupBy("edge", *[F.floor(F.col(c) / F.col("edge")).alias(c) for c in ("sx", "sy", "sz")]).count())
    fullest = cells.groupBy("edge").agg(F.max("count").alias("most")).filter(F.col("most") <= MAX_CELL_STATIONS)
    return fullest.agg(F.max("edge")).first()[0] or MIN_CELL_KM


def nearest_station(points: DataFrame, stations: DataFrame,
                    base_cell_km: float | None = None, growth: float = CELL_GROWTH) -> DataFrame:
    """For each distinct (lat, lon) of ``points``: nearest station code and km.

    Ties go to the lowest code; there is no distance cap. ``stations`` has
    ``station, lat, lon``. Rows with a null coordinate are ignored. Each grid
    level is one join and one aggregation over the positions still open.
    """
    # Stored first: the search aggregates by the positions, and reading them keeps
    # the (long) coordinate conversion out of that generated code.
    pos = store_table(points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                      .select("lat", "lon"), "sensor_positions").distinct()
    px, py, pz = unit_xyz(F.col("lat"), F.col("lon"))
    remaining = pos.select("lat", "lon", px.alias("px"), py.alias("py"), pz.alias("pz"))
    sx, sy, sz = unit_xyz(F.col("lat"), F.col("lon"))
    st = (stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
          .select("station", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
                  sx.alias("sx"), sy.alias("sy"), sz.alias("sz")))
    st = store_table(st, "station_positions")
    if base_cell_km is None:
        base_cell_km = _first_cell_km(st)
    offsets = _neighbour_offsets()

    found = []
    size = base_cell_km
    while True:
        last = size > 2 * EARTH_RADIUS_KM
        cx, cy, cz = _cells([F.col("sx"), F.col("sy"), F.col("sz")], size)
        keys = (st.select("*", F.explode(offsets).alias("o"))
                .select("station", "s_lat", "s_lon", "sx", "sy", "sz",
                        (cx + F.col("o")[0]).alias("kx"), (cy + F.col("o")[1]).alias("ky"),
                        (cz + F.col("o")[2]).alias("kz")))
        qx, qy, qz = _cells([F.col("px"), F.col("py"), F.col("pz")], size)
        probe = remaining.select("*", qx.alias("kx"), qy.alias("ky"), qz.alias("kz"))
        pairs = probe.join(keys, ["kx", "ky", "kz"], "left")
        chord = F.sqrt(F.pow(F.col("px") - F.col("sx"), 2) + F.pow(F.col("py") - F.col("sy"), 2)
                       + F.pow(F.col("pz") - F.col("sz"), 2))
        km = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
        best = (pairs.select("lat", "lon", "px", "py", "pz", "station",
                             F.when(F.col("station").isNotNull(),
                                    F.struct(km.alias("km"), "station")).alias("c"),
                             chord.alias("chord"))
                .groupBy("lat", "lon", "px", "py", "pz")
                .agg(F.min("c").alias("b"), F.min("chord").alias("chord")))
        settled_flag = F.lit(True) if last else F.coalesce(F.col("chord") < size * (1 - 1e-9), F.lit(False))
        level = best.withColumn("settled", settled_flag)
        if not last:
            level = store_table(level, "nearest_station")
        found.append(level.where("settled").select("lat", "lon", F.col("b.station").alias("station"),
                                                   F.col("b.km").alias("km")))
        if last:
            break
        remaining = level.where(~F.col("settled")).select("lat", "lon", "px", "py", "pz")
        if remaining.isEmpty():
            break
        size *= growth
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out.where(F.col("station").isNotNull())
