"""Labels that put a home on the catalogue's vocabulary: vintage, size, materials.

All are native column expressions (``when`` chains and map lookups), so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appraisal foundation codes and the catalogue foundation type each stands for.
FOUNDATION_LABELS = {
    "SLAB": "Slab",
    "PIER AND B": "Ambient",
    "WOOD POST": "Ambient",
}

# Appraisal roof covering codes and the catalogue roof material each stands for.
ROOF_LABELS = {
    "COMPOSITIO": "Composition Shingles",
    "WOOD SHING": "Wood Shingles",
    "METAL": "Metal, Dark",
    "TILE": "Tile, all",
}

# Catalogue roof labels merged into one, and the label they become.
MERGED_TILE_LABELS = ["Tile, Clay or Ceramic", "Tile, Concrete"]
TILE_LABEL = "Tile, all"


def vintage_bin(year: Column) -> Column:
    """Construction decade: ``<1940``, ``1940s`` .. ``2000s``, ``2010s`` for 2010 on; null stays null."""
    decade = F.concat((F.floor(year / 10) * 10).cast("bigint").cast("string"), F.lit("s"))
    return (F.when(year.isNull(), F.lit(None).cast("string"))
            .when(year < 1940, F.lit("<1940"))
            .when(year >= 2010, F.lit("2010s"))
            .otherwise(decade))


def area_bin(area: Column) -> Column:
    """Floor-area label.

    Below 500: ``0-499``; 500-999 in steps of 250; 1000-2999 in steps of 500;
    3000-5999: ``3000-3999`` (the catalogue has nothing between 3500 and
    8000); 6000 and up: ``4000+``.  Null stays null.
    """
    def step_label(width: int) -> Column:
        lo = F.floor(area / width) * width
        return F.concat(lo.cast("bigint").cast("string"), F.lit("-"),
                        (lo + width - 1).cast("bigint").cast("string"))

    return (F.when(area.isNull(), F.lit(None).cast("string"))
            .when(area < 500, F.lit("0-499"))
            .when(area < 1000, step_label(250))
            .when(area < 3000, step_label(500))
            .when(area < 6000, F.lit("3000-3999"))
            .otherwise(F.lit("4000+")))


def recode(code: Column, labels: dict[str, str]) -> Column:
    """Dictionary lookup by exact code; unknown or null codes give null."""
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.try_element_at(mapping, code)


def foundation_type(code: Column) -> Column:
    return recode(code, FOUNDATION_LABELS)


def roof_material(code: Column) -> Column:
    return recode(code, ROOF_LABELS)


def merge_tile_labels(label: Column) -> Column:
    """Catalogue roof labels with the two tile kinds merged."""
    return F.when(label.isin(MERGED_TILE_LABELS), F.lit(TILE_LABEL)).otherwise(label)
