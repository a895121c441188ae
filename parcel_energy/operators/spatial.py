"""Spatial joins and footprint matching.

Candidate pairs come from a grid equi-join: every shape's bounding box is
exploded into the grid cells it touches, both sides join on the cell, and a
pair is kept only in the one cell holding the lower-left corner of the
overlap of the two boxes, so no ``distinct`` is needed.  A huge parcel spreads
over many cells and so over many tasks instead of becoming a hot key.  The
exact intersection test and the overlap area then run on the surviving pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_energy.functions import geometry as geo
from parcel_energy.operators.relational import top1

FRACTION_DECIMALS = 9
DEFAULT_CELLS_PER_SHAPE = 2.0
# Fine grid cells across a region of median size, which tell its inside from its border.
INNER_CELLS = 32
# Metres per degree of latitude, and square feet per square metre.
METRES_PER_DEGREE = 111320.0
SQFT_PER_SQM = 10.7639
# The archetype catalogue's building types of single-family homes.
ATTACHED, DETACHED = "Single-Family Attached", "Single-Family Detached"


def with_shape_columns(df: DataFrame, geom: str = "geometry") -> DataFrame:
    """Add bounds, area, oriented edges and one vertex per part."""
    return df.select("*", *geo.bounds(geom), geo.area(geom).alias("area"),
                     geo.edges(geom).alias("edges"), geo.part_points(geom).alias("part_points"))


def suggested_cell_size(*shapes: DataFrame, factor: float = DEFAULT_CELLS_PER_SHAPE) -> float:
    """Grid cell size: ``factor`` times the largest median box extent of the inputs.

    One small aggregate per input; shapes then touch a handful of cells each.
    """
    best = 0.0
    for df in shapes:
        ext = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
        row = df.agg(F.percentile_approx(ext, 0.5, 1000).alias("m")).collect()[0]
        if row.m is not None:
            best = max(best, float(row.m))
    return best * factor if best > 0 else 0.01


def _cells(cell: float):
    c = F.lit(cell)
    x0, x1 = F.floor(F.col("xmin") / c), F.floor(F.col("xmax") / c)
    y0, y1 = F.floor(F.col("ymin") / c), F.floor(F.col("ymax") / c)
    return F.explode(F.flatten(F.transform(F.sequence(x0, x1), lambda i: F.transform(
        F.sequence(y0, y1), lambda j: F.struct(i.alias("cx"), j.alias("cy"))))))


def candidate_pairs(left: DataFrame, right: DataFrame, cell: float,
                    left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Pairs whose bounding boxes overlap (touching included), each exactly once.

    ``left`` and ``right`` carry bounds, ``edges`` and ``part_points``; their
    output columns are prefixed ``l_`` and ``r_``.
    """
    shape = ["xmin", "ymin", "xmax", "ymax", "edges", "part_points"]
    lsel = left.select(*[F.col(c).alias(f"l_{c}") for c in left_cols + shape], _cells(cell).alias("cell"))
    rsel = right.select(*[F.col(c).alias(f"r_{c}") for c in right_cols + shape], _cells(cell).alias("cell"))
    lsel = lsel.select("*", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")).drop("cell")
    rsel = rsel.select("*", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")).drop("cell")
    joined = lsel.join(rsel, ["cx", "cy"])
    ox = F.greatest("l_xmin", "r_xmin")
    oy = F.greatest("l_ymin", "r_ymin")
    c = F.lit(cell)
    keep = ((ox <= F.least("l_xmax", "r_xmax")) & (oy <= F.least("l_ymax", "r_ymax"))
            & (F.col("cx") == F.floor(ox / c)) & (F.col("cy") == F.floor(oy / c)))
    return joined.where(keep).drop("cx", "cy")


def exact_pairs(pairs: DataFrame, with_overlap: bool = False) -> DataFrame:
    """Keep intersecting pairs; optionally add the shared area.

    Coordinates are first moved to the right shape's lower-left corner.
    """
    local = pairs.select(
        "*",
        geo.shift_edges("l_edges", "r_xmin", "r_ymin").alias("_le"),
        geo.shift_edges("r_edges", "r_xmin", "r_ymin").alias("_re"),
        geo.shift_points("l_part_points", "r_xmin", "r_ymin").alias("_lp"),
        geo.shift_points("r_part_points", "r_xmin", "r_ymin").alias("_rp"))
    hit = local.where(geo.intersects("_le", "_lp", "_re", "_rp"))
    if with_overlap:
        hit = hit.withColumn("overlap_area", geo.overlap_area("_le", "_re"))
    drop = ["_le", "_re", "_lp", "_rp"] + [f"{s}_{c}" for s in ("l", "r")
                                           for c in ("xmin", "ymin", "xmax", "ymax", "edges", "part_points")]
    return hit.drop(*drop)


def spatial_join(left: DataFrame, right: DataFrame, left_cols: list[str], right_cols: list[str],
                 cell: float | None = None, with_overlap: bool = False) -> DataFrame:
    """All intersecting (left, right) pairs, columns prefixed ``l_`` / ``r_``."""
    cell = cell or suggested_cell_size(left, right)
    return exact_pairs(candidate_pairs(left, right, cell, left_cols, right_cols), with_overlap)


def overlap_fractions(parcels: DataFrame, footprints: DataFrame, cell: float | None = None) -> DataFrame:
    """Per parcel (all pieces of a ``prop_id``) and intersecting footprint: shared area and fraction."""
    pieces = (parcels.where(F.col("prop_id").isNotNull() & F.col("geometry").isNotNull())
              .dropDuplicates(["prop_id", "geometry"]))
    pairs = spatial_join(pieces, footprints, ["prop_id"], ["element_type", "osmid", "area"],
                         cell, with_overlap=True)
    per_parcel = (pairs.groupBy(F.col("l_prop_id").alias("prop_id"),
                                F.col("r_element_type").alias("element_type"),
                                F.col("r_osmid").alias("osmid"))
                  .agg(F.sum("overlap_area").alias("overlap_area"),
                       F.max("r_area").alias("footprint_area")))
    fraction = F.when(F.col("footprint_area") != 0,
                      F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("overlap_area") / F.col("footprint_area"))))
    return per_parcel.select("prop_id", "element_type", "osmid",
                             F.greatest(F.lit(0.0), F.col("overlap_area")).alias("overlap_area"),
                             "footprint_area", fraction.alias("overlap_fraction"))


def _rounded(col: str = "overlap_fraction"):
    return F.round(F.col(col), FRACTION_DECIMALS)


def best_parcel_per_building(fractions: DataFrame) -> DataFrame:
    """Each footprint's parcel holding the largest share of it; ties to the smallest prop_id."""
    scored = fractions.where(F.col("overlap_fraction").isNotNull())
    return top1(scored, ["element_type", "osmid"], [(_rounded(), False), (F.col("prop_id"), True)],
                columns=fractions.columns)


def best_building_per_parcel(best_parcels: DataFrame, single_family: DataFrame,
                             rank_by: str = "fraction") -> DataFrame:
    """Per single-family parcel one footprint among those assigned to it.

    ``rank_by='fraction'`` keeps the footprint lying most within the parcel
    (a shed wholly inside beats a house 90% inside); ``rank_by='area'`` keeps
    the largest footprint, so the house wins.
    """
    kept = best_parcels.join(single_family.select("prop_id").distinct(), "prop_id", "left_semi")
    first = (_rounded(), False) if rank_by == "fraction" else (F.col("footprint_area"), False)
    if rank_by not in ("fraction", "area"):
        raise ValueError("rank_by must be 'fraction' or 'area'")
    return top1(kept, ["prop_id"], [first, (F.col("element_type"), True), (F.col("osmid"), True)],
                columns=best_parcels.columns)


def stage_counts(stage: str, df: DataFrame) -> DataFrame:
    """Rows, distinct parcels and footprints, and repeats of one matching stage."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("prop_id").alias("distinct_parcels"),
                  F.count_distinct("element_type", "osmid").alias("distinct_footprints")).select(
        F.lit(stage).alias("stage"), "rows", "distinct_parcels", "distinct_footprints",
        (F.col("rows") - F.col("distinct_parcels")).alias("repeated_parcels"),
        (F.col("rows") - F.col("distinct_footprints")).alias("repeated_footprints"))


def stable_assignment(fractions: DataFrame) -> DataFrame:
    """Greedy one-to-one assignment by descending rounded fraction.

    The greedy pass over all pairs in global order picks exactly the pairs
    that are, at some point, the best remaining pair of both their parcel and
    their footprint.  Each round therefore takes every mutually-best pair at
    once, then drops the other pairs of the parcels and footprints it used; it
    repeats until no pair remains.  Both tables are checkpointed every round, so
    a round costs the same however many came before.
    """
    from parcel_energy.session import storage_root
    storage_root(fractions.sparkSession)
    order = F.struct(-_rounded(), F.col("prop_id"), F.col("element_type"), F.col("osmid"))
    remaining = fractions.select("*", order.alias("_rank")).checkpoint()
    chosen = remaining.limit(0)
    while not remaining.isEmpty():
        best_p = remaining.groupBy("prop_id").agg(F.min("_rank").alias("_rank"))
        best_f = remaining.groupBy("element_type", "osmid").agg(F.min("_rank").alias("_rank"))
        picked = (remaining.join(best_p, ["prop_id", "_rank"], "left_semi")
                  .join(best_f, ["element_type", "osmid", "_rank"], "left_semi")
                  .select(remaining.columns).checkpoint())
        chosen = chosen.unionByName(picked).coalesce(chosen.sparkSession.sparkContext.defaultParallelism).checkpoint()
        remaining = (remaining.join(picked.select("prop_id"), "prop_id", "left_anti")
                     .join(picked.select("element_type", "osmid"), ["element_type", "osmid"], "left_anti")
                     .checkpoint())
    return chosen.select(*fractions.columns)


def classed_cells(regions: DataFrame, cell: float) -> DataFrame:
    """Grid cells around regions: ``inner`` lists those that hold the whole cell, ``open`` tells if a border may cross it.

    Where no edge's box reaches a cell, its centre decides for all of it.
    """
    slack = cell * 1e-6
    boxes = (regions.select("zcta", "edges", _cells(cell).alias("c"))
             .select("zcta", "edges", "c.cx", "c.cy", (F.col("c.cx") * cell).alias("x"), (F.col("c.cy") * cell).alias("y"),
                     F.expr(f"named_struct('x', (c.cx + 0.5D) * {cell!r}D, 'y', (c.cy + 0.5D) * {cell!r}D)").alias("centre")))
    crossed = F.exists("edges", lambda e: (
        (F.greatest(e["x1"], e["x2"]) >= F.col("x") - slack) & (F.least(e["x1"], e["x2"]) <= F.col("x") + cell + slack)
        & (F.greatest(e["y1"], e["y2"]) >= F.col("y") - slack) & (F.least(e["y1"], e["y2"]) <= F.col("y") + cell + slack)))
    classed = boxes.select("cx", "cy", "zcta", crossed.alias("open"), geo.holds_point("edges", "centre").alias("held"))
    return classed.groupBy("cx", "cy").agg(F.collect_set(F.when(~F.col("open") & F.col("held"), F.col("zcta"))).alias("inner"),
                                           F.bool_or("open").alias("open"))


def _placed(shapes: DataFrame, regions: DataFrame, fine: float) -> DataFrame:
    """Shapes with the regions known to hold their corner (``inner``), and whether no border can cross them (``done``)."""
    corner = F.col("part_points")[0]
    placed = shapes.withColumns({"cx": F.floor(corner["x"] / fine), "cy": F.floor(corner["y"] / fine)})
    within = ((F.floor(F.col("xmin") / fine) == F.col("cx")) & (F.floor(F.col("xmax") / fine) == F.col("cx"))
              & (F.floor(F.col("ymin") / fine) == F.col("cy")) & (F.floor(F.col("ymax") / fine) == F.col("cy")))
    placed = (placed.join(classed_cells(regions, fine), ["cx", "cy"], "left")
              .withColumn("done", within & ~F.coalesce("open", F.lit(False))).drop("cx", "cy"))
    return placed.withColumn("inner", F.coalesce("inner", F.expr("cast(array() as array<string>)")))


def region_join(shapes: DataFrame, regions: DataFrame, shape_cols: list[str], cell: float | None = None) -> DataFrame:
    """Shapes paired with every region (e.g. ZIP area) they intersect; shapes are not cut.

    Regions are few and large.  A fine grid tells which cells lie wholly inside them: a shape with a
    corner in such a cell belongs to the region at once.  Shapes within a cell that no border crosses are
    done; only the others are tested against the regions' edges, which a coarse grid brings to them.
    """
    extent = suggested_cell_size(regions, factor=1.0)
    placed = _placed(shapes, regions, extent / INNER_CELLS)
    sure = placed.select(*[F.col(c).alias(f"l_{c}") for c in shape_cols], F.explode("inner").alias("r_zcta"))
    unsure = (candidate_pairs(placed.where("done is not true"), regions, cell or extent / 4, [*shape_cols, "inner"], ["zcta"])
              .where(~F.array_contains("l_inner", F.col("r_zcta"))))
    return sure.unionByName(exact_pairs(unsure).drop("l_inner"))


def region_shares(parcels: DataFrame, regions: DataFrame) -> DataFrame:
    """``prop_id``, ``zcta`` and the ``share`` of the parcel's area that lies in that region.

    All pieces of a ``prop_id`` form its parcel.  A piece that no border can cross counts whole; only
    the others are cut along the regions' edges.
    """
    extent = suggested_cell_size(regions, factor=1.0)
    placed = _placed(parcels, regions, extent / INNER_CELLS)
    whole = placed.where("done").select("prop_id", F.explode("inner").alias("zcta"), F.col("area").alias("inside"))
    # The pieces are on the right: coordinates count from their corner, which keeps small areas exact.
    cut = exact_pairs(candidate_pairs(regions, placed.where("done is not true"), extent / 4, ["zcta"], ["prop_id"]), True)
    inside = whole.unionByName(cut.select(F.col("r_prop_id").alias("prop_id"), F.col("l_zcta").alias("zcta"),
                                          F.col("overlap_area").alias("inside")))
    totals = parcels.groupBy("prop_id").agg(F.sum("area").alias("total")).where("total > 0")
    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("inside") / F.col("total")))
    return (inside.groupBy("prop_id", "zcta").agg(F.sum("inside").alias("inside")).join(totals, "prop_id")
            .select("prop_id", "zcta", share.alias("share")))


def main_region(shares: DataFrame) -> DataFrame:
    """The region that holds most of each parcel; ties to the smallest ``zcta``."""
    return top1(shares.where(_rounded("share") > 0), ["prop_id"], [(_rounded("share"), False), ("zcta", True)])


def home_buildings(fractions: DataFrame, homes: DataFrame, min_share: float) -> DataFrame:
    """Buildings of each home: those of which at least ``min_share`` lies on its parcel."""
    return (fractions.where(_rounded() >= min_share).join(homes.select("prop_id"), "prop_id", "left_semi")
            .select("prop_id", "element_type", "osmid"))


def block_links(owned: DataFrame, footprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between homes that share a building or whose buildings touch.

    The smallest home of a building stands for it, so a long row under one outline gives one link a home,
    not one a pair.
    """
    buildings = owned.groupBy("element_type", "osmid").agg(F.min("prop_id").alias("home"))
    shared = owned.join(buildings, ["element_type", "osmid"]).select(F.col("prop_id").alias("a"), F.col("home").alias("b"))
    shapes = footprints.join(buildings, ["element_type", "osmid"])
    near = candidate_pairs(shapes, shapes, suggested_cell_size(shapes), ["home"], ["home"]).where("l_home < r_home")
    return shared.unionByName(exact_pairs(near).select(F.col("l_home").alias("a"), F.col("r_home").alias("b")))


def home_blocks(owned: DataFrame, components: DataFrame) -> DataFrame:
    """Per home: its buildings, and the block of attached homes it belongs to."""
    homes = (owned.groupBy("prop_id").agg(F.count("*").alias("buildings"))
             .join(components.select(F.col("node").alias("prop_id"), "root"), "prop_id", "left")
             .select("prop_id", "buildings", F.coalesce("root", "prop_id").alias("block_id")))
    sizes = homes.groupBy("block_id").agg(F.count("*").alias("block_homes"))
    return homes.join(sizes, "block_id").select(
        "prop_id", "buildings", "block_id", "block_homes",
        F.when(F.col("block_homes") > 1, ATTACHED).otherwise(DETACHED).alias("building_type"))


def unlinked_parcels(parcels: DataFrame, properties: DataFrame) -> DataFrame:
    """Parcels with no account, or with one that no property has; ``has_account`` tells which.

    Those without an account are many and equal in the join key, so they stay out of the join.
    """
    without = parcels.where(F.col("prop_id").isNull()).withColumn("has_account", F.lit(False))
    unknown = parcels.where(F.col("prop_id").isNotNull()).join(properties.select("prop_id"), "prop_id", "left_anti")
    return without.unionByName(unknown.withColumn("has_account", F.lit(True)))


def unlinked_per_zip(parcels: DataFrame) -> DataFrame:
    """Per ZIP text: parcels without an account and with an unknown one, and their areas."""
    def area(kind):
        return F.coalesce(F.sum(F.when(kind, F.col("shape_area"))), F.lit(0.0))

    account = F.col("has_account")
    return parcels.groupBy("situs_zip").agg(
        F.count_if(~account).alias("no_account_parcels"), F.count_if(account).alias("unknown_account_parcels"),
        area(~account).alias("no_account_area"), area(account).alias("unknown_account_area"))


def rectangle_edges(xmin: float, ymin: float, xmax: float, ymax: float) -> tuple[str, str]:
    """SQL literals of a closed rectangle's counter-clockwise edges and its one part point."""
    pts = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    edges = ", ".join(
        f"named_struct('x1', CAST({a[0]!r} AS DOUBLE), 'y1', CAST({a[1]!r} AS DOUBLE), "
        f"'x2', CAST({b[0]!r} AS DOUBLE), 'y2', CAST({b[1]!r} AS DOUBLE))"
        for a, b in zip(pts, pts[1:]))
    point = f"array(named_struct('x', CAST({xmin!r} AS DOUBLE), 'y', CAST({ymin!r} AS DOUBLE)))"
    return f"array({edges})", point


def footprint_sqft(area_deg2, ymin, ymax):
    """Planar area in squared degrees as square feet at the shape's mid latitude (equirectangular)."""
    lat = F.radians((ymin + ymax) / 2)
    return area_deg2 * F.lit(METRES_PER_DEGREE ** 2 * SQFT_PER_SQM) * F.cos(lat)


def footprint_area_check(matches: DataFrame, shapes: DataFrame, summary: DataFrame,
                         low: float = 0.5, high: float = 2.0, accuracy: int = 10000) -> DataFrame:
    """Per matched home: footprint area in square feet beside the appraised first floor.

    ``ratio`` is footprint over first-floor area.  It is judged against the
    median ratio of the home's ZIP, which cancels any systematic scale error
    of the map or the conversion: ``plausible`` is false when the ratio is
    below ``low`` or above ``high`` times that median, as when a shed, a
    garage or a neighbour's house was matched.  The medians are one
    approximate-percentile aggregate per ZIP.
    """
    feet = shapes.select("element_type", "osmid",
                         footprint_sqft(F.col("area"), F.col("ymin"), F.col("ymax")).alias("footprint_sqft"))
    homes = summary.select("prop_id", "area_1st", "main_area", "num_floors")
    ratio = F.when(F.col("area_1st") > 0, F.col("footprint_sqft") / F.col("area_1st"))
    rows = (matches.select("prop_id", "situs_zip", "element_type", "osmid", "building")
            .join(feet, ["element_type", "osmid"])
            .join(homes, "prop_id")
            .withColumn("ratio", ratio))
    medians = rows.groupBy("situs_zip").agg(F.percentile_approx("ratio", 0.5, accuracy).alias("zip_median_ratio"))
    relative = F.col("ratio") / F.col("zip_median_ratio")
    joined = rows.join(medians, rows["situs_zip"].eqNullSafe(medians["situs_zip"]), "left").drop(medians["situs_zip"])
    return joined.select("prop_id", "situs_zip", "element_type", "osmid", "building", "footprint_sqft",
                         "area_1st", "main_area", "num_floors", "ratio", "zip_median_ratio",
                         ((relative >= low) & (relative <= high)).alias("plausible"))
