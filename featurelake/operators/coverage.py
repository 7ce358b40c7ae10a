"""How much of some areas' ground other polygons cover, with overlaps counted once."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions.cover import covered_in_cells
from featurelake.functions.grid import cells_in_pieces
from featurelake.operators.spatial import area_pieces, finer_pieces
from featurelake.sources.stored import stored

EARTH_RADIUS_M = 6371008.8
# The covering polygons are cut into cells of about 100 metres.  Cells with many of them are cut again, and once more.
COVER_LEVEL, STEPS, TIMES = 10, 3, 2
MOST_TOGETHER = 12


def _covered_cells(covers: DataFrame) -> DataFrame:
    """The cells that ``covers`` touch: level, bx, by, whether they are ``full``, and ``all`` the polygons there if not.

    However densely polygons lie or overlap, few end up together: small cells are soon full, and what else covers those is left out.
    """
    found = []
    pieces = area_pieces(covers, "id", equal_area=True, coarsest=COVER_LEVEL, finest=COVER_LEVEL).where("level IS NOT NULL").drop("id")
    for level in range(COVER_LEVEL, COVER_LEVEL + STEPS * TIMES + 1, STEPS):
        pieces = stored(pieces, "cover-pieces")
        sizes = pieces.groupBy("cx", "cy").agg(F.max("inner").alias("full"), F.count("*").alias("n"))
        full = sizes.where("full").select(F.lit(level).alias("level"), "cx", "cy", "full", F.lit(None).cast(pieces.schema["members"].dataType).alias("all"))
        crowded = sizes.where(f"NOT full AND n > {MOST_TOGETHER if level < COVER_LEVEL + STEPS * TIMES else 2**62}").select("cx", "cy")
        calm = pieces.join(sizes.where("full").select("cx", "cy").union(crowded), ["cx", "cy"], "left_anti")
        found += [full, calm.groupBy("level", "cx", "cy").agg(F.lit(False).alias("full"), F.flatten(F.collect_list("members")).alias("all"))]
        pieces = finer_pieces(pieces.join(crowded, ["cx", "cy"], "left_semi"), level, STEPS)
    return stored(reduce(DataFrame.union, found).withColumnsRenamed({"level": "fine", "cx": "bx", "cy": "by"}), "covered-cells")


def covered_ground(areas: DataFrame, covers: DataFrame, key: str = "area_id") -> DataFrame:
    """``key``, area_m2 and the part of it that ``covers`` cover, in square metres, for every area with decodable geometry.

    Both tables have geometry and srid.  Sizes are those of a map that keeps them: x is the longitude, y the sine of the latitude, with
    straight edges between the vertices.  Both are cut by grid cell, and what is covered is added up over the cells, so neither a large area nor
    a built-up one is held in one task.  Equal polygons are looked at once, and so are cells that lie wholly inside several areas.
    """
    square = (EARTH_RADIUS_M * math.pi / 180) ** 2
    pieces = stored(area_pieces(areas, key, equal_area=True, finest=COVER_LEVEL), "area-pieces")
    cells = pieces.where("level IS NOT NULL")
    known = pieces.select(key).distinct()
    levels = sorted(r["level"] for r in cells.select("level").distinct().collect())  # at most a few
    if not levels:
        return known.select(key, F.lit(0.0).alias("area_m2"), F.lit(0.0).alias("built_m2"))
    built = _covered_cells(covers.select("geometry", "srid").distinct().withColumn("id", F.lit(0)))
    size, lies_in = F.arrow_udf(covered_in_cells, "double"), F.arrow_udf(cells_in_pieces, "boolean")
    whole = cells.select(key, size("cx", "cy", "level", "inner", "members", "cx", "cy", "level", "inner", "members").alias("size"))
    place, wider = ["fine", "bx", "by"], ["level", "cx", "cy"]
    up = F.inline(F.array(*[F.struct(F.lit(k).alias("level"), *[F.expr(f"shiftright(b{c}, fine - {k})").alias(f"c{c}") for c in "xy"]) for k in levels]))
    pairs = built.select(*place, up).join(cells, wider).select(key, *place, *wider, lies_in("bx", "by", "fine", *wider[1:], "level", "inner", "members").alias("within"))
    pairs = stored(pairs.where("within IS NULL OR within"), "covered-pairs")
    # Few bytes can mean much work here, so these rows are dealt out to all tasks.
    tasks = int(covers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inside, border = pairs.where("within").select(key, *place), pairs.where("within IS NULL").select(key, *place, *wider)
    nothing = [F.lit(True), F.lit(None).cast(built.schema["all"].dataType)]
    alone = built.join(inside, place, "left_semi").repartition(tasks, *place).select(*place, size("bx", "by", "fine", "full", "all", "bx", "by", "fine", *nothing).alias("size"))
    part = border.join(built, place).join(cells, [key, *wider]).repartition(tasks, *place)
    part = part.select(key, size("bx", "by", "fine", "full", "all", "cx", "cy", "level", "inner", "members").alias("size"))
    met = inside.join(alone, place).select(key, "size").union(part)
    sums = lambda df, name: df.groupBy(key).agg((F.sum("size") * square).alias(name))
    return known.join(sums(whole, "area_m2"), key, "left").join(sums(met, "built_m2"), key, "left").fillna(0.0, ["area_m2", "built_m2"])
