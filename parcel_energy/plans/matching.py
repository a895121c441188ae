"""Archetype jobs: catalogue selection, home keys, tiered matching and picks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.operators import matching as mt
from parcel_energy.operators.appraisal import EXPORT_YEAR, single_family_summary
from parcel_energy.operators.relational import equal_width_histogram, fixed_histogram
from parcel_energy.plans.appraisal import summary_frame
from parcel_energy.plans.common import appraisal, output_dir, save, staged
from parcel_energy.sources import versioned
from parcel_energy.sources.tables import read_table


def catalogue_snapshot(spark: SparkSession, data_dir: str, state: str = mt.DEFAULT_STATE) -> DataFrame:
    """The state's slice of the archetype catalogue, saved once and reused until the catalogue changes."""
    source = hashlib.sha1(versioned.state_of(spark, f"{data_dir}/archetypes.parquet").encode()).hexdigest()[:12]
    path = output_dir(spark, f"catalogue/{source}/state={state}", data_dir)
    if not versioned.path_exists(spark, f"{path}/_SUCCESS"):
        (read_table(spark, data_dir, "archetypes").where(F.col("state") == state)
         .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def archetype_catalogue_select(spark: SparkSession, data_dir: str, state: str = mt.DEFAULT_STATE,
                               city: str = mt.DEFAULT_CITY,
                               building_type: str = mt.DEFAULT_BUILDING_TYPE) -> DataFrame:
    """The city's single-family detached archetypes with the matching fields."""
    return mt.select_catalogue(catalogue_snapshot(spark, data_dir, state), state, city, building_type)


def _homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.homes(summary_frame(spark, data_dir))


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir, "home_match_keys", lambda: mt.home_match_keys(_homes(spark, data_dir)))


def home_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each single-family home's vintage, stories, area bin, foundation and roof keys."""
    return _keys(spark, data_dir)


def _matched(spark: SparkSession, data_dir: str):
    keys = _keys(spark, data_dir)
    catalogue = archetype_catalogue_select(spark, data_dir)
    matched = staged(spark, data_dir, "tiered_match", lambda: mt.tiered_match(keys, catalogue))
    return keys, catalogue, matched


def matched_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home's winning tier and key."""
    return _matched(spark, data_dir)[2]


def tiered_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home's first tier with candidates and the number of candidates."""
    _, _, matched = _matched(spark, data_dir)
    return matched.select("prop_id", "situs_zip", "tier", "candidates")


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate archetype of each home's winning tier."""
    _, catalogue, matched = _matched(spark, data_dir)
    return mt.match_candidates(matched, catalogue)


def seeded_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archetype per home, uniform over its candidates with seed 2024."""
    _, catalogue, matched = _matched(spark, data_dir)
    return mt.seeded_pick(matched, catalogue)


def assignment_frame(spark: SparkSession, data_dir: str, year: int = EXPORT_YEAR) -> DataFrame:
    """Summary columns, match keys, tier, candidate count and picked archetype per home.

    Staged once per application and appraisal year: the load jobs all start from it.
    """
    def build() -> DataFrame:
        if year == EXPORT_YEAR:
            keys, catalogue, matched = _matched(spark, data_dir)
            return mt.assign(_homes(spark, data_dir), keys, matched, catalogue)
        home_rows = staged(spark, data_dir, f"homes_{year}", lambda: mt.homes(
            single_family_summary(appraisal(spark, data_dir), year=year)))
        keys, catalogue = mt.home_match_keys(home_rows), archetype_catalogue_select(spark, data_dir)
        return mt.assign(home_rows, keys, mt.tiered_match(keys, catalogue), catalogue)

    return staged(spark, data_dir, f"archetype_assignment_{year}", build)


def archetype_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every single-family home an archetype and store the assignment table."""
    return save(spark, assignment_frame(spark, data_dir), "archetype_assignment", data_dir)


def refresh_saved_assignment(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Bring the saved assignment up to ``year`` and report what became of each home.

    The table is found again by later applications.  It gets a new version only if a row
    differs, so repeating an update leaves it as it is.
    """
    table_dir = output_dir(spark, "saved_assignment", data_dir)
    new = assignment_frame(spark, data_dir, year)
    old = versioned.read_current(spark, table_dir)
    if old is None:
        return mt.assignment_changes(versioned.commit(spark, new, table_dir).limit(0), new)
    if not (new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty()):
        versioned.commit(spark, new, table_dir)
    return mt.assignment_changes(old, new)


def assignment_refresh(spark: SparkSession, data_dir: str, year: int = EXPORT_YEAR) -> DataFrame:
    """Save the assignment of the year before, then update it to ``year`` and report each home's change."""
    refresh_saved_assignment(spark, data_dir, year - 1)
    return refresh_saved_assignment(spark, data_dir, year)


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes per ZIP and number of candidates."""
    return mt.match_counts(tiered_match(spark, data_dir))


def candidate_count_histogram(spark: SparkSession, data_dir: str, bins: int = 123) -> DataFrame:
    """Equal-width histogram of candidate counts over all homes."""
    return equal_width_histogram(tiered_match(spark, data_dir), "candidates", bins, "homes")


def varying_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue inputs on which a home's candidates differ."""
    _, catalogue, matched = _matched(spark, data_dir)
    return mt.varying_columns(matched, catalogue, read_table(spark, data_dir, "archetypes"))


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home key values absent from the catalogue, with home counts."""
    keys = home_match_keys(spark, data_dir)
    return mt.vocabulary_gaps(keys, archetype_catalogue_select(spark, data_dir))


def archetype_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP, how often each archetype was picked and its (cumulative) share."""
    return mt.archetype_shares(seeded_pick(spark, data_dir))


def unmatched_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes without a candidate in any tier, with their match keys."""
    home_rows = _homes(spark, data_dir)
    keys, _, matched = _matched(spark, data_dir)
    return (matched.where(F.col("candidates") == 0).select("prop_id")
            .join(home_rows.select("prop_id", "situs_zip", "yr_built", "main_area", "num_floors"), "prop_id")
            .join(keys.drop("situs_zip"), "prop_id")
            .select("prop_id", "situs_zip", "yr_built", "main_area", "num_floors", *mt.KEY_NAMES))


def vintage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes per ZIP and vintage, vintages numbered in code-point order."""
    from pyspark.sql import Window
    counts = (home_match_keys(spark, data_dir).where(F.col("vintage").isNotNull())
              .groupBy("situs_zip", "vintage").agg(F.count(F.lit(1)).alias("homes")))
    w = Window.partitionBy("situs_zip").orderBy("vintage")
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def home_area_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main floor area per ZIP in 500 square-foot bins up to 10,000."""
    h = _homes(spark, data_dir)
    out = fixed_histogram(h, "main_area", ["situs_zip"], 500, 20, "homes")
    return out.select("situs_zip", "bin", F.col("bin_start").cast("bigint"),
                      F.col("bin_end").cast("bigint"), "homes")


def home_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes per ZIP by foundation code and by roof covering code, with shares."""
    from pyspark.sql import Window
    h = _homes(spark, data_dir)
    stacked = h.select("situs_zip", F.explode(F.array(
        F.struct(F.lit("foundation").alias("attribute"), F.col("foundation").alias("value")),
        F.struct(F.lit("roof_covering").alias("attribute"), F.col("roof_covering").alias("value")),
    )).alias("s")).select("situs_zip", "s.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("situs_zip", "attribute", "value").agg(F.count(F.lit(1)).alias("homes"))
    w = Window.partitionBy("situs_zip", "attribute")
    return counts.withColumn("share", F.col("homes") / F.sum("homes").over(w))


def main_area_quantiles_approx(spark: SparkSession, data_dir: str,
                               quantiles=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate main-area quantiles per ZIP (rank error at most n / accuracy)."""
    h = _homes(spark, data_dir).where(F.col("main_area").isNotNull())
    agg = h.groupBy("situs_zip").agg(
        F.percentile_approx("main_area", list(quantiles), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("homes"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (agg.select("situs_zip", "homes", F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("v"))).alias("z"))
            .select("situs_zip", F.col("z.q").alias("q"), F.col("z.v").cast("bigint").alias("main_area"),
                    "homes"))


def main_area_histogram_equal_width(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of main floor area over all homes."""
    return equal_width_histogram(_homes(spark, data_dir), "main_area", bins, "homes")


def catalogue_area_histogram(spark: SparkSession, data_dir: str, state: str = mt.DEFAULT_STATE,
                             city: str = mt.DEFAULT_CITY) -> DataFrame:
    """Archetype floor area in 500 square-foot bins, for the city and for the whole state."""
    cat = catalogue_snapshot(spark, data_dir, state)
    scoped = cat.select(F.explode(F.array(
        F.struct(F.lit("city").alias("scope"), F.when(F.col("in_city") == city, F.lit(True)).alias("keep")),
        F.struct(F.lit("state").alias("scope"), F.lit(True).alias("keep")))).alias("s"), "in_sqft"
    ).where(F.col("s.keep")).select(F.col("s.scope").alias("scope"), "in_sqft")
    scopes = spark.createDataFrame([("city",), ("state",)], "scope string")
    return fixed_histogram(scoped, "in_sqft", ["scope"], 500.0, 20, "archetypes", groups=scopes)


def catalogue_sqft_histogram_equal_width(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of floor area over the selected catalogue."""
    return equal_width_histogram(archetype_catalogue_select(spark, data_dir), "sqft", bins, "archetypes")
