"""Matching homes to simulated building archetypes.

A home matches the archetypes that agree with it on the keys of the first of
six fallback tiers that has any.  Joining homes to the catalogue on vintage
alone would pair each home with a large share of the catalogue, so matching
never does that.  Instead the *catalogue* is expanded to one row per (tier,
key) and grouped: each group knows its size and ranks its members by
``bldg_id``.  A home looks up its six keys in that (small, broadcastable)
group table, keeps the first tier that hits, and the seeded pick joins on
(tier, key, rank) to fetch exactly one archetype per home.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcel_energy.functions import bins
from parcel_energy.functions.hashing import seeded_hash

# Catalogue selection defaults: the state, the city and the building type.
DEFAULT_STATE = "TX"
DEFAULT_CITY = "TX, Brannock"
DEFAULT_BUILDING_TYPE = "Single-Family Detached"
PICK_SEED = 2024

# Catalogue fields projected for matching, in order.
CATALOGUE_FIELDS = ["in_sqft", "in_vintage", "in_geometry_stories", "in_geometry_floor_area",
                    "in_geometry_foundation_type", "in_geometry_building_type_height", "in_city",
                    "in_has_pv", "in_cooling_setpoint", "in_federal_poverty_level", "in_income",
                    "in_roof_material"]

KEY_NAMES = ["vintage", "stories", "area_bin", "foundation_type", "roof_material"]
# The keys each tier compares, first tier first.
TIERS = [
    ("vintage", "stories", "area_bin", "foundation_type", "roof_material"),
    ("vintage", "stories", "area_bin", "roof_material"),
    ("vintage", "stories", "area_bin", "foundation_type"),
    ("vintage", "stories", "area_bin"),
    ("vintage", "area_bin"),
    ("vintage",),
]
KEY_COLUMNS = [f"k_{k}" for k in KEY_NAMES]
# Stand-in for a key a tier does not compare; never a real value.
UNUSED = "\u0000"


def select_catalogue(archetypes: DataFrame, state: str = DEFAULT_STATE, city: str = DEFAULT_CITY,
                     building_type: str = DEFAULT_BUILDING_TYPE) -> DataFrame:
    """The city's archetypes of one building type, matching fields renamed, tiles merged."""
    sel = archetypes.where((F.col("state") == state) & (F.col("in_city") == city)
                           & (F.col("in_geometry_building_type_height") == building_type))
    cols = [F.col("bldg_id")]
    for c in CATALOGUE_FIELDS:
        out = c[len("in_"):]
        value = bins.merge_tile_labels(F.col(c)) if c == "in_roof_material" else F.col(c)
        cols.append(value.alias(out))
    return sel.select(*cols)


def homes(summary: DataFrame) -> DataFrame:
    """Homes to match: summary rows except those built in year 0 (unknown year)."""
    return summary.where(F.col("yr_built").isNull() | (F.col("yr_built") != 0))


def home_match_keys(homes_df: DataFrame) -> DataFrame:
    """Each home's five match keys."""
    return homes_df.select(
        "prop_id", "situs_zip",
        bins.vintage_bin(F.col("yr_built")).alias("vintage"),
        F.col("num_floors").cast("int").alias("stories"),
        bins.area_bin(F.col("main_area")).alias("area_bin"),
        bins.foundation_type(F.col("foundation")).alias("foundation_type"),
        bins.roof_material(F.col("roof_covering")).alias("roof_material"),
    )


def catalogue_match_keys(catalogue: DataFrame) -> DataFrame:
    """The catalogue's values of the five match keys."""
    return catalogue.select(
        "bldg_id",
        F.col("vintage").alias("vintage"),
        F.col("geometry_stories").try_cast("int").alias("stories"),
        F.col("geometry_floor_area").alias("area_bin"),
        F.col("geometry_foundation_type").alias("foundation_type"),
        F.col("roof_material").alias("roof_material"),
    )


def expand_tiers(keys: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per id and tier whose compared keys are all non-null.

    Unused keys hold a constant, so every tier joins on the same five columns
    and a null key never equals anything.
    """
    def key_text(name: str):
        c = F.col(name)
        return c.cast("string") if name == "stories" else c

    tiers = F.array(*[
        F.struct(F.lit(t + 1).alias("tier"),
                 *[(key_text(k) if k in used else F.lit(UNUSED)).alias(f"k_{k}") for k in KEY_NAMES])
        for t, used in enumerate(TIERS)])
    exploded = keys.select(*id_cols, F.explode(tiers).alias("t")).select(*id_cols, "t.*")
    complete = F.lit(True)
    for k in KEY_COLUMNS:
        complete = complete & F.col(k).isNotNull()
    return exploded.where(complete)


def catalogue_groups(catalogue: DataFrame) -> DataFrame:
    """Catalogue members per (tier, key), ranked from 0 by ``bldg_id``, with group size and first member.

    The groups of a tier do not overlap, so its number and the first member name a group.
    The catalogue is bounded by one city's archetypes, so this window is small.
    """
    expanded = expand_tiers(catalogue_match_keys(catalogue), ["bldg_id"])
    w = Window.partitionBy("tier", *KEY_COLUMNS)
    return expanded.select(
        "bldg_id", "tier", *KEY_COLUMNS,
        (F.row_number().over(w.orderBy("bldg_id")) - 1).alias("rank"),
        F.count(F.lit(1)).over(w).alias("group_size"),
        F.min("bldg_id").over(w).alias("first_id"))


def tiered_match(keys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per home: the first tier with candidates and how many; (null, 0) without any.

    Keeps ``prop_id``, ``situs_zip`` and the winning key columns ``k_*``.
    """
    groups = catalogue_groups(catalogue).select("tier", *KEY_COLUMNS, "group_size").distinct()
    hits = expand_tiers(keys, ["prop_id"]).join(groups, ["tier", *KEY_COLUMNS])
    first = (hits.groupBy("prop_id")
             .agg(F.min_by(F.struct("tier", "group_size", *KEY_COLUMNS), F.col("tier")).alias("m"))
             .select("prop_id", "m.*"))
    return (keys.select("prop_id", "situs_zip").join(first, "prop_id", "left")
            .select("prop_id", "situs_zip", F.col("tier").cast("int").alias("tier"),
                    F.coalesce(F.col("group_size"), F.lit(0)).cast("bigint").alias("candidates"),
                    *KEY_COLUMNS))


def match_candidates(matched: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every archetype of each home's winning tier: one row per home and candidate."""
    members = catalogue_groups(catalogue).select("tier", *KEY_COLUMNS, "bldg_id")
    return (matched.where(F.col("tier").isNotNull())
            .select("prop_id", "tier", *KEY_COLUMNS)
            .join(members, ["tier", *KEY_COLUMNS])
            .select("prop_id", "tier", "bldg_id"))


def seeded_pick(matched: DataFrame, catalogue: DataFrame, seed: int = PICK_SEED) -> DataFrame:
    """One archetype per home, uniform over its candidates and repeatable.

    Position ``md5-hash(seed, prop_id) mod candidates`` among the candidates
    sorted by ``bldg_id``; null without candidates.  One equi-join on
    (tier, key, rank) fetches it, so no candidate list is ever built.
    """
    members = catalogue_groups(catalogue).select("tier", *KEY_COLUMNS, "rank", "bldg_id")
    pick = F.when(F.col("candidates") > 0, F.pmod(seeded_hash(seed, F.col("prop_id")), F.col("candidates")))
    with_rank = matched.withColumn("rank", pick)
    return (with_rank.join(members, ["tier", *KEY_COLUMNS, "rank"], "left")
            .select("prop_id", "situs_zip", "tier", "candidates", "bldg_id"))


def assign(homes_df: DataFrame, keys: DataFrame, matched: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The homes with their match keys, tier, candidate count and picked archetype."""
    picks = seeded_pick(matched, catalogue).select(
        "prop_id", "tier", "candidates", F.col("bldg_id").alias("selected_bldg_id"))
    return homes_df.join(keys.drop("situs_zip"), "prop_id").join(picks, "prop_id")


def assignment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of each home between two assignments: new, gone, kept or changed."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("prop_id", F.struct("situs_zip", "selected_bldg_id").alias(name))

    rows = side(old, "old").join(side(new, "new"), "prop_id", "full")
    was, now = F.col("old.selected_bldg_id"), F.col("new.selected_bldg_id")
    status = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone")
              .when(was.eqNullSafe(now), "kept").otherwise("changed"))
    zip_code = F.when(F.col("new").isNull(), F.col("old.situs_zip")).otherwise(F.col("new.situs_zip"))
    return rows.select("prop_id", zip_code.alias("situs_zip"), status.alias("status"),
                       was.alias("old_bldg_id"), now.alias("new_bldg_id"))


def varying_columns(matched: DataFrame, catalogue: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Per home with two or more candidates: catalogue inputs on which they differ.

    Homes with the same winning (tier, key) share one candidate set, so the
    distinct counts are computed once per catalogue group and joined to homes.
    """
    considered = [c for c in archetypes.columns if c != "bldg_id" and not c.startswith("out_")]
    members = catalogue_groups(catalogue).select("tier", *KEY_COLUMNS, "bldg_id", "group_size")
    raw = members.where(F.col("group_size") >= 2).join(archetypes.select("bldg_id", *considered), "bldg_id")
    counts = raw.groupBy("tier", *KEY_COLUMNS).agg(
        *[F.count_distinct(F.col(c)).alias(c) for c in considered])
    stacked = counts.select("tier", *KEY_COLUMNS, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_values"))
        for c in considered])).alias("s")).select("tier", *KEY_COLUMNS, "s.*")
    differing = stacked.where(F.col("distinct_values") >= 2)
    return (matched.where(F.col("candidates") >= 2).select("prop_id", "tier", *KEY_COLUMNS)
            .join(differing, ["tier", *KEY_COLUMNS])
            .select("prop_id", "column_name", "distinct_values"))


def vocabulary_gaps(keys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Home key values that no catalogue archetype has, with the number of homes."""
    def stacked(df: DataFrame) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("value"))
                        for k in KEY_NAMES])
        return df.select(F.explode(arr).alias("s")).select("s.*").where(F.col("value").isNotNull())

    known = stacked(catalogue_match_keys(catalogue)).distinct()
    return (stacked(keys).join(known, ["key_name", "value"], "left_anti")
            .groupBy("key_name", "value").agg(F.count(F.lit(1)).alias("homes")))


def match_counts(matched: DataFrame) -> DataFrame:
    """Homes per ZIP and candidate count."""
    return matched.groupBy("situs_zip", "candidates").agg(F.count(F.lit(1)).alias("homes"))


def archetype_shares(picks: DataFrame) -> DataFrame:
    """Per ZIP: homes picking each archetype, share, rank and cumulative share.

    The windows run over (ZIP, archetype) counts, at most one row per
    archetype per ZIP.
    """
    counts = (picks.where(F.col("bldg_id").isNotNull())
              .groupBy("situs_zip", "bldg_id").agg(F.count(F.lit(1)).alias("homes")))
    by_zip = Window.partitionBy("situs_zip")
    ordered = by_zip.orderBy(F.col("homes").desc(), F.col("bldg_id").asc())
    total = F.sum("homes").over(by_zip)
    return counts.select(
        "situs_zip", "bldg_id", "homes",
        (F.col("homes") / total).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
        (F.sum("homes").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         / total).alias("cumulative_share"))
