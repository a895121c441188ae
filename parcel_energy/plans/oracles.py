"""Independent DuckDB SQL that states what several jobs return.

Each constant is an independent restatement, in plain SQL over the raw tables
(registered as views under their table names), of a job's result.  The test
suite runs both and compares them.
"""

from __future__ import annotations

TAB = "chr(9)"


def _cut(start: str, length: str, line: str = "line") -> str:
    return f"NULLIF(trim(substring({line}, {start}, {length}), ' ' || {TAB}), '')"


def _int(text: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"


# The fixed floor and component layout: (name, start, width).
_DETAIL_LAYOUT = [("prop_id", 1, 12), ("prop_val_yr", 13, 4), ("imprv_id", 17, 12), ("imprv_det_id", 29, 12),
                  ("imprv_det_type_cd", 41, 10), ("imprv_det_type_desc", 51, 25),
                  ("imprv_det_class_cd", 76, 10), ("yr_built", 86, 4), ("depreciation_yr", 90, 4),
                  ("imprv_det_area", 94, 15), ("imprv_det_val", 109, 14)]
_DETAIL_TYPES = {"prop_id": "BIGINT", "prop_val_yr": "INTEGER", "imprv_id": "BIGINT", "imprv_det_id": "BIGINT",
                 "yr_built": "INTEGER", "depreciation_yr": "INTEGER", "imprv_det_val": "BIGINT"}


def _detail_column(name: str, start: int, width: int) -> str:
    text = _cut(str(start), str(width))
    if name == "imprv_det_area":
        return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN CAST(trunc(TRY_CAST({text} AS DECIMAL(38,10))) AS BIGINT) END AS {name}")
    if name in _DETAIL_TYPES:
        return f"{_int(text, _DETAIL_TYPES[name])} AS {name}"
    return f"{text} AS {name}"


INGEST_DETAILS_SQL = "SELECT " + ",\n       ".join(
    _detail_column(n, s, w) for n, s, w in _DETAIL_LAYOUT) + "\nFROM detail_lines"

BUILDING_FLOORS_SQL = f"""
WITH d AS ({INGEST_DETAILS_SQL}),
k AS (SELECT imprv_id, imprv_det_type_cd AS cd, coalesce(imprv_det_area, 0) AS a, yr_built
      FROM d WHERE prop_val_yr = 2023 AND imprv_det_type_cd IN ('1ST','2ND','3RD','4TH','5TH','ADDL','095')),
s AS (SELECT imprv_id,
        sum(CASE WHEN cd = '1ST' THEN a ELSE 0 END)::BIGINT AS area_1st,
        sum(CASE WHEN cd = '2ND' THEN a ELSE 0 END)::BIGINT AS area_2nd,
        sum(CASE WHEN cd = '3RD' THEN a ELSE 0 END)::BIGINT AS area_3rd,
        sum(CASE WHEN cd = '4TH' THEN a ELSE 0 END)::BIGINT AS area_4th,
        sum(CASE WHEN cd = '5TH' THEN a ELSE 0 END)::BIGINT AS area_5th,
        sum(CASE WHEN cd = 'ADDL' THEN a ELSE 0 END)::BIGINT AS area_addl,
        sum(CASE WHEN cd = '095' THEN a ELSE 0 END)::BIGINT AS area_hvac,
        min(yr_built) AS yr_built
      FROM k GROUP BY imprv_id)
SELECT imprv_id, area_1st, area_2nd, area_3rd, area_4th, area_5th, area_addl, area_hvac,
       ((area_1st > 0)::INT + (area_2nd > 0)::INT + (area_3rd > 0)::INT + (area_4th > 0)::INT
        + (area_5th > 0)::INT + (area_addl > 0)::INT) AS num_floors,
       CASE WHEN area_addl <> 0 THEN 'ADDL' WHEN area_5th <> 0 THEN '5TH' WHEN area_4th <> 0 THEN '4TH'
            WHEN area_3rd <> 0 THEN '3RD' WHEN area_2nd <> 0 THEN '2ND' WHEN area_1st <> 0 THEN '1ST' END
         AS highest_floor,
       (area_1st + area_2nd + area_3rd + area_4th + area_5th + area_addl)::BIGINT AS main_area,
       yr_built
FROM s
"""

PRUNE_FIELDS_SQL = """
SELECT field_name, datatype, start_pos, end_pos FROM appraisal_layout
WHERE file_name = 'PROP'
  AND field_name NOT IN ('filler', 'mineral_lease_name', 'mineral_lease_operator')
  AND NOT regexp_matches(field_name, 'sup_|flag|mineral|ag_|rendition_|timber_|_agent_|py_|jan1_|appr_|ex_|mortgage_|qualify_yr|_prorate')
  AND NOT EXISTS (
      SELECT 1 FROM range(1, length(field_name) + 1) r(i)
      WHERE substring(field_name, i::INT, 7) = '_exempt'
        AND (i < 3 OR substring(field_name, (i - 2)::INT, 2) NOT IN ('co', 'en', 'so', 'pc')))
"""

LAYOUT_CASTS_SQL = """
WITH p AS (
  SELECT file_name, field_name, datatype,
         regexp_extract(lower(datatype), '^\\s*([a-z_]+)\\s*\\(\\s*([0-9]+)\\s*(,\\s*([0-9]+)\\s*)?\\)\\s*$', 1) AS w,
         regexp_extract(lower(datatype), '^\\s*([a-z_]+)\\s*\\(\\s*([0-9]+)\\s*(,\\s*([0-9]+)\\s*)?\\)\\s*$', 2) AS n,
         regexp_extract(lower(datatype), '^\\s*([a-z_]+)\\s*\\(\\s*([0-9]+)\\s*(,\\s*([0-9]+)\\s*)?\\)\\s*$', 4) AS s
  FROM appraisal_layout)
SELECT file_name, field_name, datatype,
       CASE WHEN w = 'int' AND n <> '' AND s = '' THEN
              CASE WHEN n::INT < 5 THEN 'smallint' WHEN n::INT < 10 THEN 'int' ELSE 'bigint' END
            WHEN w = 'numeric' AND n <> '' AND s = '' THEN
              CASE WHEN contains(field_name, '_yr') THEN 'smallint' ELSE 'double' END
            WHEN w = 'numeric' AND s <> '' THEN 'decimal(' || n::INT || ',' || s::INT || ')'
            ELSE 'string' END AS spark_type
FROM p
"""

FIXED_WIDTH_SCAN_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, line FROM improvement_lines),
f AS (SELECT l.rid, a.field_name, {_cut('a.start_pos', 'a.end_pos - a.start_pos + 1', 'l.line')} AS txt
      FROM l JOIN appraisal_layout a ON a.file_name = 'IMP_INFO')
SELECT {", ".join(f"max(txt) FILTER (WHERE field_name = '{c}') AS {c}" for c in
                  ["prop_id", "prop_val_yr", "imprv_id", "imprv_type_cd", "imprv_type_desc", "imprv_state_cd",
                   "imprv_homesite", "imprv_val", "imprv_homesite_pct", "imp_new_yr", "imp_new_val", "filler"])}
FROM f GROUP BY rid
"""

_METER_ROWS = """
SELECT spid, group_label, kwh_value, received_at,
       CASE WHEN regexp_full_match(reading_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(reading_time AS TIMESTAMP) END AS ts
FROM meter_readings
"""

METER_INGEST_SQL = f"""
WITH r AS ({_METER_ROWS}),
v AS (SELECT * FROM r WHERE ts IS NOT NULL),
latest AS (SELECT spid, ts, max(received_at) AS received_at FROM v GROUP BY spid, ts)
SELECT v.spid,
       NULLIF(regexp_extract(max(group_label), 'ZIP ([0-9]{{5}})', 1), '') AS zip,
       NULLIF(regexp_extract(max(group_label), 'residential (.*?) aggregate', 1), '') AS service_class,
       TRY_CAST(replace(NULLIF(regexp_extract(max(group_label), '([0-9][0-9,]*) meters', 1), ''), ',', '') AS INTEGER)
         AS meter_count,
       v.ts, year(v.ts) AS year, sum(kwh_value) AS kwh, count(*)::INTEGER AS readings, v.received_at
FROM v JOIN latest USING (spid, ts, received_at)
GROUP BY v.spid, v.ts, v.received_at
"""

METER_GROUP_TOTALS_SQL = f"""
WITH s AS ({METER_INGEST_SQL})
SELECT spid, max(zip) AS zip, max(service_class) AS service_class, max(meter_count) AS meter_count,
       count(*) AS hours, count(*) FILTER (WHERE kwh IS NULL) AS null_hours,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(kwh) AS total_kwh
FROM s GROUP BY spid
"""

ARCHETYPE_CATALOGUE_SELECT_SQL = """
SELECT bldg_id, in_sqft AS sqft, in_vintage AS vintage, in_geometry_stories AS geometry_stories,
       in_geometry_floor_area AS geometry_floor_area, in_geometry_foundation_type AS geometry_foundation_type,
       in_geometry_building_type_height AS geometry_building_type_height, in_city AS city,
       in_has_pv AS has_pv, in_cooling_setpoint AS cooling_setpoint,
       in_federal_poverty_level AS federal_poverty_level, in_income AS income,
       CASE WHEN in_roof_material IN ('Tile, Clay or Ceramic', 'Tile, Concrete') THEN 'Tile, all'
            ELSE in_roof_material END AS roof_material
FROM archetypes
WHERE state = 'TX' AND in_city = 'TX, Brannock' AND in_geometry_building_type_height = 'Single-Family Detached'
"""

CATALOGUE_AREA_HISTOGRAM_SQL = """
WITH v AS (
  SELECT 'city' AS scope, in_sqft AS x FROM archetypes WHERE state = 'TX' AND in_city = 'TX, Brannock'
  UNION ALL SELECT 'state', in_sqft FROM archetypes WHERE state = 'TX'),
b AS (SELECT scope, CASE WHEN x = 10000 THEN 20 ELSE floor(x / 500)::INT + 1 END AS bin
      FROM v WHERE x IS NOT NULL AND x >= 0 AND x <= 10000),
g AS (SELECT s.scope, k.bin FROM (VALUES ('city'), ('state')) s(scope), range(1, 21) k(bin))
SELECT g.scope, g.bin::INTEGER AS bin, (g.bin - 1) * 500.0 AS bin_start, g.bin * 500.0 AS bin_end,
       count(b.bin) AS archetypes
FROM g LEFT JOIN b ON g.scope = b.scope AND g.bin = b.bin
GROUP BY g.scope, g.bin
"""

METER_DUPLICATE_HOURS_SQL = f"""
WITH r AS ({_METER_ROWS}),
v AS (SELECT * FROM r WHERE ts IS NOT NULL),
latest AS (SELECT spid, ts, max(received_at) AS received_at FROM v GROUP BY spid, ts)
SELECT spid, ts, count(*)::INTEGER AS readings, list(kwh_value ORDER BY kwh_value ASC NULLS LAST) AS kwh_values
FROM v JOIN latest USING (spid, ts, received_at)
GROUP BY spid, ts HAVING count(*) > 1
"""



def _typed(text: str, name: str, sql_type: str) -> str:
    """Typed value of a cut field, with the '00-' repair of value fields."""
    if sql_type == "VARCHAR":
        return text
    if "_val" in name:
        text = f"replace({text}, '00-', '')"
    if sql_type in ("SMALLINT", "INTEGER", "BIGINT"):
        return _int(text, sql_type)
    if sql_type == "DOUBLE":
        return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({text} AS DOUBLE) END")
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({text} AS {sql_type}) END")


def _layout_parse(file_name: str, table: str, fields: list[tuple[str, str]]) -> str:
    """Rows of one export cut by the layout table, with the wanted fields typed."""
    cuts = ", ".join(f"max(txt) FILTER (WHERE field_name = '{n}') AS {n}" for n, _ in fields)
    typed = ", ".join(f"{_typed(n, n, t)} AS {n}" for n, t in fields)
    return f"""(WITH l AS (SELECT row_number() OVER () AS rid, line FROM {table}),
  f AS (SELECT l.rid, l.line, a.field_name,
               {_cut('a.start_pos', 'a.end_pos - a.start_pos + 1', 'l.line')} AS txt
        FROM l JOIN appraisal_layout a ON a.file_name = '{file_name}'),
  c AS (SELECT rid, any_value(line) AS line, {cuts} FROM f GROUP BY rid)
  SELECT line, {typed} FROM c)"""


_PROPERTY_FIELDS = [("prop_id", "BIGINT"), ("prop_val_yr", "SMALLINT")] + [
    (c, "VARCHAR") for c in ["situs_num", "situs_street_prefx", "situs_street", "situs_street_suffix",
                             "situs_unit", "situs_city", "situs_zip", "abs_subdv_cd", "hood_cd", "block",
                             "en_exempt", "pc_exempt", "so_exempt", "eco_exempt"]] + [
    ("land_acres", "DECIMAL(20,4)")] + [
    (c, "DOUBLE") for c in ["appraised_val", "land_hstd_val", "land_non_hstd_val", "imprv_hstd_val",
                            "imprv_non_hstd_val", "market_value", "ten_percent_cap", "assessed_val"]]
_BUILDING_FIELDS = [("prop_id", "BIGINT"), ("prop_val_yr", "SMALLINT"), ("imprv_id", "BIGINT"),
                    ("imprv_type_desc", "VARCHAR"), ("imprv_state_cd", "VARCHAR"), ("imprv_homesite", "VARCHAR"),
                    ("imprv_val", "DOUBLE"), ("imprv_homesite_pct", "DECIMAL(13,4)")]
_ATTRIBUTE_FIELDS = [("prop_id", "BIGINT"), ("prop_val_yr", "SMALLINT"), ("imprv_id", "BIGINT"),
                     ("imprv_det_id", "BIGINT"), ("imprv_attr_desc", "VARCHAR"), ("imprv_attr_cd", "VARCHAR")]
_ATTRS = [("Foundation", "foundation"), ("Grade Factor", "grade_factor"), ("Roof Covering", "roof_covering"),
          ("Roof Style", "roof_style"), ("Shape Factor", "shape_factor"), ("Ceiling Factor", "ceiling_factor")]

def _summary_sql(zip_filter: str = "") -> str:
    return f"""
WITH p0 AS (SELECT * FROM {_layout_parse('PROP', 'property_lines', _PROPERTY_FIELDS)} WHERE prop_val_yr = 2023{zip_filter}),
i0 AS (SELECT * FROM {_layout_parse('IMP_INFO', 'improvement_lines', _BUILDING_FIELDS)}
       WHERE prop_val_yr = 2023 AND imprv_type_desc = '1 FAM DWELLING'),
a0 AS (SELECT * FROM {_layout_parse('IMP_ATR', 'attribute_lines', _ATTRIBUTE_FIELDS)} WHERE prop_val_yr = 2023),
d0 AS (SELECT * FROM ({INGEST_DETAILS_SQL}) WHERE prop_val_yr = 2023),
k AS (SELECT prop_id FROM p0 INTERSECT SELECT prop_id FROM i0),
b AS (SELECT DISTINCT imprv_id FROM i0),
p AS (SELECT * FROM p0 WHERE prop_id IN (SELECT prop_id FROM k)),
i AS (SELECT * FROM i0 WHERE prop_id IN (SELECT prop_id FROM k) AND imprv_id IS NOT NULL),
d AS (SELECT * FROM d0 WHERE prop_id IN (SELECT prop_id FROM k) AND imprv_id IN (SELECT imprv_id FROM b)),
a AS (SELECT * FROM a0 WHERE prop_id IN (SELECT prop_id FROM k) AND imprv_id IN (SELECT imprv_id FROM b)),
fl AS (SELECT imprv_id,
        sum(CASE WHEN imprv_det_type_cd = '1ST' THEN coalesce(imprv_det_area, 0) ELSE 0 END)::BIGINT AS area_1st,
        sum(CASE WHEN imprv_det_type_cd = '2ND' THEN coalesce(imprv_det_area, 0) ELSE 0 END)::BIGINT AS area_2nd,
        sum(CASE WHEN imprv_det_type_cd = '3RD' THEN coalesce(imprv_det_area, 0) ELSE 0 END)::BIGINT AS area_3rd,
        sum(CASE WHEN imprv_det_type_cd = '4TH' THEN coalesce(imprv_det_area, 0) ELSE 0 END)::BIGINT AS area_4th,
        sum(CASE WHEN imprv_det_type_cd = '5TH' THEN coalesce(imprv_det_area, 0) ELSE 0 END)::BIGINT AS area_5th,
        sum(CASE WHEN imprv_det_type_cd = 'ADDL' THEN coalesce(imprv_det_area, 0) ELSE 0 END)::BIGINT AS area_addl,
        sum(CASE WHEN imprv_det_type_cd = '095' THEN coalesce(imprv_det_area, 0) ELSE 0 END)::BIGINT AS area_hvac,
        min(yr_built) AS yr_built
      FROM d WHERE imprv_det_type_cd IN ('1ST','2ND','3RD','4TH','5TH','ADDL','095') GROUP BY imprv_id),
floors AS (SELECT *,
       ((area_1st > 0)::INT + (area_2nd > 0)::INT + (area_3rd > 0)::INT + (area_4th > 0)::INT
        + (area_5th > 0)::INT + (area_addl > 0)::INT) AS num_floors,
       CASE WHEN area_addl <> 0 THEN 'ADDL' WHEN area_5th <> 0 THEN '5TH' WHEN area_4th <> 0 THEN '4TH'
            WHEN area_3rd <> 0 THEN '3RD' WHEN area_2nd <> 0 THEN '2ND' WHEN area_1st <> 0 THEN '1ST' END
         AS highest_floor,
       (area_1st + area_2nd + area_3rd + area_4th + area_5th + area_addl)::BIGINT AS main_area
      FROM fl),
single AS (SELECT imprv_det_id, imprv_attr_desc, max(imprv_attr_cd) AS cd FROM a
           GROUP BY prop_id, prop_val_yr, imprv_id, imprv_det_id, imprv_attr_desc HAVING count(*) = 1),
piv AS (SELECT imprv_det_id, max(cd) FILTER (WHERE imprv_attr_desc = 'Floor Factor') AS floor,
        {", ".join(f"max(cd) FILTER (WHERE imprv_attr_desc = '{a}') AS {c}" for a, c in _ATTRS)}
        FROM single GROUP BY imprv_det_id),
per_detail AS (SELECT piv.*, dd.imprv_id, dd.imprv_det_area,
               list_position(['1ST','2ND','3RD','4TH','5TH'], floor) AS floor_rank
               FROM piv JOIN d dd USING (imprv_det_id) WHERE floor IN ('1ST','2ND','3RD','4TH','5TH')),
per_floor AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY imprv_id, floor_rank
              ORDER BY imprv_det_area DESC NULLS LAST, imprv_det_id) AS rn FROM per_detail) WHERE rn = 1),
attrs AS (SELECT imprv_id,
          {", ".join(f"arg_min({c}, floor_rank) FILTER (WHERE {c} IS NOT NULL) AS {c}" for _, c in _ATTRS)}
          FROM per_floor GROUP BY imprv_id),
bldg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY imprv_id ORDER BY line DESC) AS rn FROM i)
         WHERE rn = 1),
scored AS (SELECT bldg.imprv_id, bldg.prop_id, bldg.imprv_val, bldg.imprv_state_cd, bldg.imprv_homesite,
                  bldg.imprv_homesite_pct, floors.* EXCLUDE (imprv_id)
           FROM bldg LEFT JOIN floors USING (imprv_id)),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prop_id
         ORDER BY main_area DESC NULLS LAST, imprv_id) AS rn FROM scored) WHERE rn = 1),
props AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prop_id ORDER BY line DESC) AS rn FROM p)
          WHERE rn = 1)
SELECT best.prop_id, best.imprv_id, props.prop_val_yr, props.situs_num, props.situs_street_prefx,
       props.situs_street, props.situs_street_suffix, props.situs_unit, props.situs_city, props.situs_zip,
       props.appraised_val, best.area_1st, best.area_2nd, best.area_3rd, best.area_4th, best.area_5th,
       best.area_addl, best.area_hvac, best.num_floors, best.highest_floor, best.main_area, best.yr_built,
       {", ".join(f"attrs.{c}" for _, c in _ATTRS)},
       props.land_acres, best.imprv_val, best.imprv_state_cd, props.abs_subdv_cd, props.hood_cd, props.block,
       props.land_hstd_val, props.land_non_hstd_val, props.imprv_hstd_val, props.imprv_non_hstd_val,
       props.market_value, props.ten_percent_cap, props.assessed_val, best.imprv_homesite,
       best.imprv_homesite_pct, props.en_exempt, props.pc_exempt, props.so_exempt, props.eco_exempt
FROM best LEFT JOIN attrs USING (imprv_id) JOIN props USING (prop_id)
"""


SINGLE_FAMILY_SUMMARY_SQL = _summary_sql()
SUMMARY_FOR_ZIPS_SQL = _summary_sql(" AND situs_zip IN ('70000', '70001')")

# Tier rules stated as join predicates: the keys each tier compares.
_TIER_KEYS = {1: ['vintage', 'stories', 'area_bin', 'foundation_type', 'roof_material'], 2: ['vintage', 'stories', 'area_bin', 'roof_material'], 3: ['vintage', 'stories', 'area_bin', 'foundation_type'], 4: ['vintage', 'stories', 'area_bin'], 5: ['vintage', 'area_bin'], 6: ['vintage']}


def _tier_condition(t: int) -> str:
    return " AND ".join(f"h.{k} = c.{k}" for k in _TIER_KEYS[t])


_HOME_KEYS_SQL = f"""
WITH s AS ({SINGLE_FAMILY_SUMMARY_SQL}),
h AS (SELECT * FROM s WHERE yr_built IS NULL OR yr_built <> 0)
SELECT prop_id, situs_zip,
  CASE WHEN yr_built IS NULL THEN NULL WHEN yr_built < 1940 THEN '<1940' WHEN yr_built >= 2010 THEN '2010s'
       ELSE (floor(yr_built / 10) * 10)::BIGINT::VARCHAR || 's' END AS vintage,
  num_floors AS stories,
  CASE WHEN main_area IS NULL THEN NULL WHEN main_area < 500 THEN '0-499'
       WHEN main_area < 1000 THEN (floor(main_area / 250) * 250)::BIGINT::VARCHAR || '-'
                                  || (floor(main_area / 250) * 250 + 249)::BIGINT::VARCHAR
       WHEN main_area < 3000 THEN (floor(main_area / 500) * 500)::BIGINT::VARCHAR || '-'
                                  || (floor(main_area / 500) * 500 + 499)::BIGINT::VARCHAR
       WHEN main_area < 6000 THEN '3000-3999' ELSE '4000+' END AS area_bin,
  CASE foundation WHEN 'SLAB' THEN 'Slab' WHEN 'PIER AND B' THEN 'Ambient' WHEN 'WOOD POST' THEN 'Ambient' END
    AS foundation_type,
  CASE roof_covering WHEN 'COMPOSITIO' THEN 'Composition Shingles' WHEN 'WOOD SHING' THEN 'Wood Shingles'
       WHEN 'METAL' THEN 'Metal, Dark' WHEN 'TILE' THEN 'Tile, all' END AS roof_material
FROM h
"""

_BRUTE_FORCE_MATCH_SQL = f"""
WITH h AS ({_HOME_KEYS_SQL}),
c AS (SELECT bldg_id, vintage, TRY_CAST(geometry_stories AS INTEGER) AS stories, geometry_floor_area AS area_bin,
             geometry_foundation_type AS foundation_type, roof_material FROM ({ARCHETYPE_CATALOGUE_SELECT_SQL})),
n AS (SELECT h.prop_id,
        {", ".join(f"count(c.bldg_id) FILTER (WHERE {_tier_condition(t)}) AS n{t}" for t in range(1, 7))},
        {", ".join(f"list(c.bldg_id ORDER BY c.bldg_id) FILTER (WHERE {_tier_condition(t)}) AS l{t}"
                   for t in range(1, 7))}
      FROM h LEFT JOIN c ON h.vintage = c.vintage GROUP BY h.prop_id),
m AS (SELECT h.prop_id, h.situs_zip,
        CASE {" ".join(f"WHEN n{t} > 0 THEN {t}" for t in range(1, 7))} END AS tier,
        CASE {" ".join(f"WHEN n{t} > 0 THEN n{t}" for t in range(1, 7))} ELSE 0 END AS candidates,
        CASE {" ".join(f"WHEN n{t} > 0 THEN l{t}" for t in range(1, 7))} END AS ids
      FROM h JOIN n USING (prop_id))
"""

TIERED_MATCH_SQL = _BRUTE_FORCE_MATCH_SQL + """
SELECT prop_id, situs_zip, tier::INTEGER AS tier, candidates::BIGINT AS candidates FROM m
"""

SEEDED_PICK_SQL = _BRUTE_FORCE_MATCH_SQL + """
SELECT prop_id, situs_zip, tier::INTEGER AS tier, candidates::BIGINT AS candidates,
       CASE WHEN candidates > 0 THEN
         ids[(('0x' || substr(md5('2024:' || prop_id::VARCHAR), 1, 15))::BIGINT % candidates + 1)::BIGINT] END
         AS bldg_id
FROM m
"""

_HOMES_SQL = f"SELECT * FROM ({SINGLE_FAMILY_SUMMARY_SQL}) WHERE yr_built IS NULL OR yr_built <> 0"

MATCH_CANDIDATES_SQL = _BRUTE_FORCE_MATCH_SQL + """
SELECT prop_id, tier::INTEGER AS tier, unnest(ids) AS bldg_id FROM m WHERE candidates > 0
"""

MATCH_COUNTS_SQL = _BRUTE_FORCE_MATCH_SQL + """
SELECT situs_zip, candidates::BIGINT AS candidates, count(*) AS homes FROM m GROUP BY situs_zip, candidates
"""

UNMATCHED_HOMES_SQL = _BRUTE_FORCE_MATCH_SQL + f"""
SELECT m.prop_id, s.situs_zip, s.yr_built, s.main_area, s.num_floors,
       h.vintage, h.stories, h.area_bin, h.foundation_type, h.roof_material
FROM m JOIN h ON m.prop_id = h.prop_id JOIN ({_HOMES_SQL}) s ON s.prop_id = m.prop_id
WHERE m.candidates = 0
"""

VINTAGE_COUNTS_SQL = f"""
SELECT situs_zip, vintage, count(*) AS homes,
       row_number() OVER (PARTITION BY situs_zip ORDER BY vintage)::INTEGER AS position
FROM ({_HOME_KEYS_SQL}) WHERE vintage IS NOT NULL GROUP BY situs_zip, vintage
"""

_CATALOGUE_KEYS_SQL = f"""
SELECT bldg_id, vintage, TRY_CAST(geometry_stories AS INTEGER) AS stories, geometry_floor_area AS area_bin,
       geometry_foundation_type AS foundation_type, roof_material FROM ({ARCHETYPE_CATALOGUE_SELECT_SQL})"""

_KEY_NAMES = ["vintage", "stories", "area_bin", "foundation_type", "roof_material"]


def _stacked_keys(source: str) -> str:
    return " UNION ALL ".join(f"SELECT '{k}' AS key_name, {k}::VARCHAR AS value FROM ({source})" for k in _KEY_NAMES)


VOCABULARY_GAPS_SQL = f"""
WITH hv AS ({_stacked_keys(_HOME_KEYS_SQL)}), cv AS ({_stacked_keys(_CATALOGUE_KEYS_SQL)})
SELECT key_name, value, count(*) AS homes FROM hv
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cv WHERE cv.key_name = hv.key_name AND cv.value = hv.value)
GROUP BY key_name, value
"""

# Catalogue inputs compared among a home's candidates: every column but the id and outputs.
_ARCHETYPE_INPUTS = ["in_sqft", "in_vintage", "in_geometry_stories", "in_geometry_floor_area",
                     "in_geometry_foundation_type", "in_geometry_building_type_height", "in_city", "in_has_pv",
                     "in_cooling_setpoint", "in_federal_poverty_level", "in_income", "in_roof_material",
                     "weight", "state"]

VARYING_COLUMNS_SQL = f"""
WITH mc AS ({MATCH_CANDIDATES_SQL}),
j AS (SELECT mc.prop_id, a.* FROM mc JOIN archetypes a ON a.bldg_id = mc.bldg_id),
multi AS (SELECT prop_id FROM mc GROUP BY prop_id HAVING count(*) >= 2),
u AS ({" UNION ALL ".join(f"SELECT prop_id, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM j GROUP BY prop_id" for c in _ARCHETYPE_INPUTS)})
SELECT prop_id, column_name, distinct_values FROM u
WHERE distinct_values >= 2 AND prop_id IN (SELECT prop_id FROM multi)
"""


def _equal_width(values_sql: str, bins: int, count_name: str) -> str:
    """Equal-width histogram of column ``x`` of ``values_sql``."""
    return f"""
WITH v AS (SELECT x::DOUBLE AS x FROM ({values_sql}) WHERE x IS NOT NULL),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(greatest(floor((x - lo) / ((hi - lo) / {bins}))::BIGINT + 1, 1), {bins}) AS bin FROM v, e),
g AS (SELECT k AS bin FROM range(1, {bins + 1}) r(k))
SELECT g.bin::INTEGER AS bin, e.lo + (g.bin - 1) * ((e.hi - e.lo) / {bins}) AS bin_start,
       e.lo + g.bin * ((e.hi - e.lo) / {bins}) AS bin_end, count(b.bin) AS {count_name}
FROM g CROSS JOIN e LEFT JOIN b ON g.bin = b.bin WHERE e.lo IS NOT NULL GROUP BY g.bin, e.lo, e.hi
"""


CANDIDATE_COUNT_HISTOGRAM_SQL = _equal_width(TIERED_MATCH_SQL.replace(
    "candidates::BIGINT AS candidates", "candidates::BIGINT AS x"), 123, "homes")
MAIN_AREA_HISTOGRAM_EQUAL_WIDTH_SQL = _equal_width(f"SELECT main_area AS x FROM ({_HOMES_SQL})", 20, "homes")
CATALOGUE_SQFT_HISTOGRAM_EQUAL_WIDTH_SQL = _equal_width(
    f"SELECT sqft AS x FROM ({ARCHETYPE_CATALOGUE_SELECT_SQL})", 50, "archetypes")

HOME_AREA_HISTOGRAM_SQL = f"""
WITH h AS ({_HOMES_SQL}), z AS (SELECT DISTINCT situs_zip FROM h),
b AS (SELECT situs_zip, CASE WHEN main_area = 10000 THEN 20 ELSE floor(main_area / 500)::INT + 1 END AS bin
      FROM h WHERE main_area IS NOT NULL AND main_area >= 0 AND main_area <= 10000),
g AS (SELECT z.situs_zip, k AS bin FROM z, range(1, 21) r(k))
SELECT g.situs_zip, g.bin::INTEGER AS bin, ((g.bin - 1) * 500)::BIGINT AS bin_start, (g.bin * 500)::BIGINT AS bin_end,
       count(b.bin) AS homes
FROM g LEFT JOIN b ON g.situs_zip IS NOT DISTINCT FROM b.situs_zip AND g.bin = b.bin
GROUP BY g.situs_zip, g.bin
"""

HOME_ATTRIBUTE_COUNTS_SQL = f"""
WITH h AS ({_HOMES_SQL}),
s AS (SELECT situs_zip, 'foundation' AS attribute, foundation AS value FROM h
      UNION ALL SELECT situs_zip, 'roof_covering', roof_covering FROM h),
c AS (SELECT situs_zip, attribute, value, count(*) AS homes FROM s WHERE value IS NOT NULL
      GROUP BY situs_zip, attribute, value)
SELECT situs_zip, attribute, value, homes, homes / sum(homes) OVER (PARTITION BY situs_zip, attribute) AS share
FROM c
"""

ARCHETYPE_SHARES_SQL = f"""
WITH p AS ({SEEDED_PICK_SQL}),
c AS (SELECT situs_zip, bldg_id, count(*) AS homes FROM p WHERE bldg_id IS NOT NULL GROUP BY situs_zip, bldg_id)
SELECT situs_zip, bldg_id, homes, homes / sum(homes) OVER (PARTITION BY situs_zip) AS share,
       row_number() OVER (PARTITION BY situs_zip ORDER BY homes DESC, bldg_id)::INTEGER AS rank,
       sum(homes) OVER (PARTITION BY situs_zip ORDER BY homes DESC, bldg_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(homes) OVER (PARTITION BY situs_zip) AS cumulative_share
FROM c
"""

ARCHETYPE_ASSIGNMENT_SQL = f"""
SELECT s.*, k.vintage, k.stories, k.area_bin, k.foundation_type, k.roof_material,
       p.tier, p.candidates, p.bldg_id AS selected_bldg_id
FROM ({_HOMES_SQL}) s JOIN ({_HOME_KEYS_SQL}) k ON k.prop_id = s.prop_id
JOIN ({SEEDED_PICK_SQL}) p ON p.prop_id = s.prop_id
"""


def _assigned(remove_poor_matches: bool) -> str:
    poor = " AND (area_bin IS NULL OR area_bin <> '4000+')" if remove_poor_matches else ""
    return (f"SELECT * FROM ({ARCHETYPE_ASSIGNMENT_SQL}) "
            f"WHERE selected_bldg_id IS NOT NULL AND situs_zip IS NOT NULL{poor}")


def _zip_load(remove_poor_matches: bool, column: str = "out_electricity_total_energy_consumption") -> str:
    return f"""
WITH a AS ({_assigned(remove_poor_matches)}),
hh AS (SELECT situs_zip, selected_bldg_id AS bldg_id, count(*) AS n FROM a GROUP BY situs_zip, selected_bldg_id),
tot AS (SELECT situs_zip, sum(n) AS homes FROM hh GROUP BY situs_zip),
j AS (SELECT hh.situs_zip, p.timestamp, sum(hh.n * p.{column}) AS kwh,
             sum(hh.n) AS contributing
      FROM hh JOIN load_profiles p ON p.bldg_id = hh.bldg_id GROUP BY hh.situs_zip, p.timestamp)
SELECT j.situs_zip, j.timestamp, CASE WHEN contributing = homes THEN kwh END AS modelled_kwh,
       homes::BIGINT AS homes, contributing::BIGINT AS contributing_homes
FROM j JOIN tot ON tot.situs_zip = j.situs_zip
"""


ZIP_LOAD_SQL = _zip_load(False)

ZIP_COOLING_LOAD_SQL = f"""
WITH c AS ({_zip_load(False, "out_electricity_cooling_energy_consumption")}), t AS ({ZIP_LOAD_SQL})
SELECT c.situs_zip, c.timestamp, c.modelled_kwh AS cooling_kwh, t.modelled_kwh AS total_kwh,
       CASE WHEN t.modelled_kwh <> 0 THEN c.modelled_kwh / t.modelled_kwh END AS cooling_share,
       c.homes, c.contributing_homes
FROM c JOIN t ON t.situs_zip = c.situs_zip AND t.timestamp = c.timestamp
"""

NEEDED_PROFILES_SQL = f"""
SELECT bldg_id, timestamp, out_electricity_total_energy_consumption AS kwh FROM load_profiles
WHERE bldg_id IN (SELECT selected_bldg_id FROM ({_assigned(False)}))
"""

MISSING_PROFILES_SQL = f"""
SELECT selected_bldg_id AS bldg_id, count(*) AS homes, count(DISTINCT situs_zip) AS zips
FROM ({_assigned(False)}) WHERE selected_bldg_id NOT IN (SELECT bldg_id FROM load_profiles)
GROUP BY selected_bldg_id
"""


def _common(ts: str) -> str:
    return f"make_timestamp(1904, month({ts}), day({ts}), hour({ts}), minute({ts}), 0)"


def _model_common_year(remove_poor_matches: bool) -> str:
    return f"""
WITH z AS ({_zip_load(remove_poor_matches)}), l AS (SELECT situs_zip, max(timestamp) AS last FROM z GROUP BY situs_zip)
SELECT z.situs_zip, {_common('z.timestamp')} AS ts, modelled_kwh, homes, contributing_homes
FROM z JOIN l ON l.situs_zip = z.situs_zip WHERE z.timestamp < l.last
"""


MODEL_COMMON_YEAR_SQL = _model_common_year(False)

_YEARS = [2017, 2018, 2019, 2020, 2021]

YEAR_OVERLAY_SQL = f"""
WITH s AS ({METER_INGEST_SQL}),
c AS (SELECT spid, zip, year, kwh, {_common('ts')} AS ts FROM s)
SELECT spid, max(zip) AS zip, ts,
       {", ".join(f"max(kwh) FILTER (WHERE year = {y}) AS kwh_{y}" for y in _YEARS)}
FROM c GROUP BY spid, ts
"""


def _model_vs_meter(remove_poor_matches: bool) -> str:
    return f"""
WITH o AS ({YEAR_OVERLAY_SQL}), s AS ({METER_INGEST_SQL}),
m AS ({_model_common_year(remove_poor_matches)})
SELECT o.spid, o.zip, o.ts, {", ".join(f"o.kwh_{y}" for y in _YEARS)}, m.modelled_kwh
FROM o LEFT JOIN m ON m.situs_zip = o.zip AND m.ts = o.ts
WHERE o.spid IN (SELECT spid FROM s WHERE service_class = 'single family')
"""


MODEL_VS_METER_SQL = _model_vs_meter(False)
MODEL_VS_METER_CLEAN_SQL = _model_vs_meter(True)
_VALUES = [f"kwh_{y}" for y in _YEARS] + ["modelled_kwh"]


def _resample(grain: str, how: str) -> str:
    if grain == "day":
        period = "ts::DATE"
        spine = "unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE"
    else:
        period = "last_day(ts::DATE)"
        spine = ("last_day(unnest(generate_series(date_trunc('month', min(ts))::DATE, "
                 "date_trunc('month', max(ts))::DATE, INTERVAL 1 MONTH))::DATE)")
    if how == "sum":
        aggs = ", ".join(f"coalesce(sum({c}), 0.0) AS {c}" for c in _VALUES)
        fill = ", ".join(f"coalesce(a.{c}, 0.0) AS {c}" for c in _VALUES)
    else:
        aggs = ", ".join(f"avg({c}) AS {c}" for c in _VALUES)
        fill = ", ".join(f"a.{c}" for c in _VALUES)
    return f"""
WITH v AS ({MODEL_VS_METER_SQL}),
sp AS (SELECT spid, {spine} AS period FROM v GROUP BY spid),
a AS (SELECT spid, {period} AS period, {aggs}, count(*) AS observations FROM v GROUP BY spid, {period})
SELECT sp.spid, sp.period, {fill}, coalesce(a.observations, 0) AS observations
FROM sp LEFT JOIN a ON a.spid = sp.spid AND a.period = sp.period
"""


DAILY_LOAD_SQL = f"SELECT spid, period AS day, {', '.join(_VALUES)}, observations FROM ({_resample('day', 'sum')})"
MONTHLY_LOAD_SQL = (f"SELECT spid, period AS month_end, {', '.join(_VALUES)}, observations "
                    f"FROM ({_resample('month', 'sum')})")
MEAN_LOAD_SQL = (f"SELECT spid, 'day' AS grain, period, {', '.join(_VALUES)}, observations "
                 f"FROM ({_resample('day', 'mean')}) UNION ALL "
                 f"SELECT spid, 'month', period, {', '.join(_VALUES)}, observations FROM ({_resample('month', 'mean')})")

_TYPICAL = [f"kwh_{y}" for y in (2017, 2018, 2019, 2020)]
TYPICAL_YEAR_SQL = f"""
SELECT spid, zip, ts,
       CASE WHEN {" + ".join(f"({c} IS NOT NULL)::INT" for c in _TYPICAL)} > 0
            THEN ({" + ".join(f"coalesce({c}, 0.0)" for c in _TYPICAL)})
                 / ({" + ".join(f"({c} IS NOT NULL)::INT" for c in _TYPICAL)}) END AS metered_typical,
       modelled_kwh
FROM ({MODEL_VS_METER_SQL})
"""

COMPARE_REGIONS_SQL = f"""
WITH t AS ({TYPICAL_YEAR_SQL}), f AS (SELECT zip, min(spid) AS spid FROM t GROUP BY zip),
c AS (SELECT t.* FROM t JOIN f ON f.zip = t.zip AND f.spid = t.spid),
a AS (SELECT * FROM c WHERE zip = '70000'), b AS (SELECT * FROM c WHERE zip = '70001')
SELECT a.ts, a.metered_typical AS typical_a, a.modelled_kwh AS modelled_a,
       b.metered_typical AS typical_b, b.modelled_kwh AS modelled_b
FROM a LEFT JOIN b ON b.ts = a.ts
"""

MODEL_METER_MONTHLY_GAP_SQL = f"""
SELECT spid, last_day(ts::DATE) AS month_end, count(*) AS hours, sum(metered_typical) AS metered,
       sum(modelled_kwh) AS modelled,
       CASE WHEN sum(metered_typical) <> 0 THEN sum(modelled_kwh) / sum(metered_typical) END AS ratio
FROM ({TYPICAL_YEAR_SQL}) WHERE metered_typical IS NOT NULL AND modelled_kwh IS NOT NULL
GROUP BY spid, last_day(ts::DATE)
"""

MODEL_METER_SCALING_SQL = f"""
SELECT spid, count(*) AS hours,
       CASE WHEN sum(modelled_kwh * modelled_kwh) <> 0
            THEN sum(modelled_kwh * metered_typical) / sum(modelled_kwh * modelled_kwh) END AS scale,
       CASE WHEN stddev_pop(modelled_kwh) > 0 AND stddev_pop(metered_typical) > 0
            THEN corr(modelled_kwh, metered_typical) END AS correlation
FROM ({TYPICAL_YEAR_SQL}) WHERE metered_typical IS NOT NULL AND modelled_kwh IS NOT NULL GROUP BY spid
"""

METER_LATENESS_REPORT_SQL = f"""
WITH r AS ({_METER_ROWS}),
v AS (SELECT spid, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS delay,
             date_trunc('month', ts)::DATE AS month FROM r WHERE ts IS NOT NULL),
hrs AS (SELECT spid, month, ts, count(DISTINCT received_at) AS deliveries FROM v GROUP BY spid, month, ts),
rv AS (SELECT spid, month, count(*) FILTER (WHERE deliveries > 1) AS revised_hours FROM hrs GROUP BY spid, month),
ag AS (SELECT spid, month, count(*) AS rows, count(*) FILTER (WHERE delay > 48) AS late_rows,
              max(delay) AS max_delay_hours FROM v GROUP BY spid, month)
SELECT ag.spid, ag.month, ag.rows, ag.late_rows, rv.revised_hours, ag.max_delay_hours
FROM ag JOIN rv ON rv.spid = ag.spid AND rv.month = ag.month
"""

COUNTY_ZIP_POLYGONS_SQL = """
SELECT zcta, 4326 AS srid, geometry FROM zip_areas
WHERE srid IN (4269, 4326)
  AND TRY_CAST(zcta AS BIGINT) IN (SELECT zcta_geoid FROM zip_county
                                   WHERE county_name = 'Alderwood County' AND zcta_geoid IS NOT NULL)
"""

GEOMETRY_BOUNDS_SQL = """
WITH p AS (SELECT objectid, json_extract_string(geometry, '$.type') AS t, geometry FROM parcels
           WHERE geometry IS NOT NULL AND json_valid(geometry)),
q AS (SELECT objectid,
        CASE WHEN t = 'Polygon' THEN flatten(TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][]))
             WHEN t = 'MultiPolygon'
               THEN flatten(flatten(TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]))) END AS pts
      FROM p)
SELECT objectid, list_min(list_transform(pts, lambda v: v[1])) AS xmin, list_min(list_transform(pts, lambda v: v[2])) AS ymin,
       list_max(list_transform(pts, lambda v: v[1])) AS xmax, list_max(list_transform(pts, lambda v: v[2])) AS ymax
FROM q WHERE pts IS NOT NULL AND len(pts) > 0
"""

# Column names and types of the parsed exports.
_INGEST_PROPERTY_FIELDS = [
    ("prop_id", "BIGINT"), ("prop_type_cd", "VARCHAR"), ("prop_val_yr", "SMALLINT"), ("geo_id", "VARCHAR"),
    ("partial_owner", "VARCHAR"), ("situs_num", "VARCHAR"), ("situs_street_prefx", "VARCHAR"),
    ("situs_street", "VARCHAR"), ("situs_street_suffix", "VARCHAR"), ("situs_unit", "VARCHAR"),
    ("situs_city", "VARCHAR"), ("situs_zip", "VARCHAR"), ("legal_desc", "VARCHAR"), ("land_acres", "DECIMAL(20,4)"),
    ("abs_subdv_cd", "VARCHAR"), ("hood_cd", "VARCHAR"), ("block", "VARCHAR"), ("imprv_state_cd", "VARCHAR"),
    ("land_state_cd", "VARCHAR"), ("land_hstd_val", "DOUBLE"), ("land_non_hstd_val", "DOUBLE"),
    ("imprv_hstd_val", "DOUBLE"), ("imprv_non_hstd_val", "DOUBLE"), ("appraised_val", "DOUBLE"),
    ("ten_percent_cap", "DOUBLE"), ("assessed_val", "DOUBLE"), ("market_value", "DOUBLE"), ("en_exempt", "VARCHAR"),
    ("pc_exempt", "VARCHAR"), ("so_exempt", "VARCHAR"), ("eco_exempt", "VARCHAR"), ("deed_dt", "VARCHAR")]
_INGEST_BUILDING_FIELDS = [
    ("prop_id", "BIGINT"), ("prop_val_yr", "SMALLINT"), ("imprv_id", "BIGINT"), ("imprv_type_cd", "VARCHAR"),
    ("imprv_type_desc", "VARCHAR"), ("imprv_state_cd", "VARCHAR"), ("imprv_homesite", "VARCHAR"),
    ("imprv_val", "DOUBLE"), ("imprv_homesite_pct", "DECIMAL(13,4)"), ("imp_new_yr", "SMALLINT"),
    ("imp_new_val", "DOUBLE"), ("filler", "VARCHAR")]
_INGEST_ATTRIBUTE_FIELDS = [
    ("prop_id", "BIGINT"), ("prop_val_yr", "SMALLINT"), ("imprv_id", "BIGINT"), ("imprv_det_id", "BIGINT"),
    ("imprv_attr_id", "BIGINT"), ("imprv_attr_desc", "VARCHAR"), ("imprv_attr_cd", "VARCHAR"),
    ("imprv_attr_val", "DOUBLE")]


def _ingest(file_name: str, table: str, fields: list[tuple[str, str]]) -> str:
    return f"SELECT {', '.join(n for n, _ in fields)} FROM {_layout_parse(file_name, table, fields)}"


INGEST_PROPERTIES_SQL = _ingest("PROP", "property_lines", _INGEST_PROPERTY_FIELDS)
INGEST_IMPROVEMENTS_SQL = _ingest("IMP_INFO", "improvement_lines", _INGEST_BUILDING_FIELDS)
INGEST_ATTRIBUTES_SQL = _ingest("IMP_ATR", "attribute_lines", _INGEST_ATTRIBUTE_FIELDS)

PROPERTY_UPSERT_SQL = f"""
SELECT {", ".join(n for n, _ in _INGEST_PROPERTY_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY prop_id ORDER BY prop_val_yr DESC NULLS LAST, line DESC) AS rn
  FROM {_layout_parse("PROP", "property_lines", _INGEST_PROPERTY_FIELDS)}) WHERE rn = 1
"""

_NUMERIC_PROPERTY_FIELDS = [(n, t) for n, t in _INGEST_PROPERTY_FIELDS if t != "VARCHAR"]
_SPARK_NAMES = {"BIGINT": "bigint", "SMALLINT": "smallint", "DOUBLE": "double", "DECIMAL(20,4)": "decimal(20,4)"}

NARROW_TYPES_SQL = f"""
WITH p AS ({INGEST_PROPERTIES_SQL}),
r AS ({" UNION ALL ".join(
    f"SELECT '{n}' AS column_name, min({n})::DOUBLE AS min_value, max({n})::DOUBLE AS max_value, "
    f"coalesce(bool_and({n} = floor({n})), true) AS all_whole, '{_SPARK_NAMES[t]}' AS declared FROM p"
    for n, t in _NUMERIC_PROPERTY_FIELDS)})
SELECT column_name, min_value, max_value, all_whole,
       CASE WHEN min_value IS NULL THEN declared WHEN NOT all_whole THEN 'double'
            WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            WHEN min_value >= -9223372036854775808 AND max_value <= 9223372036854775807 THEN 'bigint'
            ELSE 'double' END AS narrow_type
FROM r
"""

DISTINCT_VALUES_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'zip_code' AS kind, situs_zip AS value FROM ({INGEST_PROPERTIES_SQL})
  UNION SELECT DISTINCT 'bldg_type', imprv_type_desc FROM ({INGEST_IMPROVEMENTS_SQL})
  UNION SELECT DISTINCT 'detail_type', imprv_det_type_desc FROM ({INGEST_DETAILS_SQL}))
SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value NULLS LAST)::INTEGER AS position FROM v
"""


def _repeats(table_name: str, key_name: str, source: str, keys: str) -> str:
    return (f"SELECT '{table_name}' AS table_name, '{key_name}' AS key_name, "
            f"(SELECT count(*) FROM ({source})) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {keys} FROM ({source}))) AS distinct_keys")


DUPLICATE_KEYS_SQL = f"""
WITH c AS (
  {_repeats("properties", "prop_id", INGEST_PROPERTIES_SQL, "prop_id")}
  UNION ALL {_repeats("improvements", "imprv_id", INGEST_IMPROVEMENTS_SQL, "imprv_id")}
  UNION ALL {_repeats("details", "imprv_det_id", INGEST_DETAILS_SQL, "imprv_det_id")}
  UNION ALL {_repeats("attributes", "imprv_attr_id", INGEST_ATTRIBUTES_SQL, "imprv_attr_id")}
  UNION ALL {_repeats("parcels", "prop_id", "SELECT * FROM parcels", "prop_id")}
  UNION ALL {_repeats("footprints", "element_type+osmid", "SELECT * FROM footprints", "element_type, osmid")})
SELECT table_name, key_name, rows, distinct_keys, rows - distinct_keys AS extra_rows FROM c
"""

CASCADE_SELECT_SQL = f"""
WITH p0 AS (SELECT * FROM ({INGEST_PROPERTIES_SQL}) WHERE prop_val_yr = 2023 AND situs_zip IN ('70000', '70001')),
i0 AS (SELECT * FROM ({INGEST_IMPROVEMENTS_SQL}) WHERE prop_val_yr = 2023 AND imprv_type_desc = '1 FAM DWELLING'),
k AS (SELECT prop_id FROM p0 INTERSECT SELECT prop_id FROM i0),
b AS (SELECT DISTINCT imprv_id FROM i0),
p AS (SELECT * FROM p0 WHERE prop_id IN (SELECT prop_id FROM k)),
i AS (SELECT * FROM i0 WHERE prop_id IN (SELECT prop_id FROM k) AND imprv_id IS NOT NULL),
d AS (SELECT * FROM ({INGEST_DETAILS_SQL}) WHERE prop_val_yr = 2023
      AND prop_id IN (SELECT prop_id FROM k) AND imprv_id IN (SELECT imprv_id FROM b)),
a AS (SELECT * FROM ({INGEST_ATTRIBUTES_SQL}) WHERE prop_val_yr = 2023
      AND prop_id IN (SELECT prop_id FROM k) AND imprv_id IN (SELECT imprv_id FROM b))
SELECT 'properties' AS table_name, count(*) AS kept_rows, count(DISTINCT prop_id) AS distinct_props,
       NULL::BIGINT AS distinct_buildings FROM p
UNION ALL SELECT 'improvements', count(*), count(DISTINCT prop_id), count(DISTINCT imprv_id) FROM i
UNION ALL SELECT 'details', count(*), count(DISTINCT prop_id), count(DISTINCT imprv_id) FROM d
UNION ALL SELECT 'attributes', count(*), count(DISTINCT prop_id), count(DISTINCT imprv_id) FROM a
"""

BUILDING_ATTRIBUTES_SQL = f"""
WITH a AS (SELECT * FROM ({INGEST_ATTRIBUTES_SQL}) WHERE prop_val_yr = 2023),
d AS (SELECT * FROM ({INGEST_DETAILS_SQL}) WHERE prop_val_yr = 2023),
single AS (SELECT imprv_det_id, imprv_attr_desc, max(imprv_attr_cd) AS cd FROM a
           GROUP BY prop_id, prop_val_yr, imprv_id, imprv_det_id, imprv_attr_desc HAVING count(*) = 1),
piv AS (SELECT imprv_det_id, max(cd) FILTER (WHERE imprv_attr_desc = 'Floor Factor') AS floor,
        {", ".join(f"max(cd) FILTER (WHERE imprv_attr_desc = '{a}') AS {c}" for a, c in _ATTRS)}
        FROM single GROUP BY imprv_det_id),
per_detail AS (SELECT piv.*, dd.imprv_id, dd.imprv_det_area,
               list_position(['1ST','2ND','3RD','4TH','5TH'], floor) AS floor_rank
               FROM piv JOIN d dd ON dd.imprv_det_id = piv.imprv_det_id
               WHERE floor IN ('1ST','2ND','3RD','4TH','5TH')),
per_floor AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY imprv_id, floor_rank
              ORDER BY imprv_det_area DESC NULLS LAST, imprv_det_id) AS rn FROM per_detail) WHERE rn = 1)
SELECT imprv_id,
       {", ".join(f"arg_min({c}, floor_rank) FILTER (WHERE {c} IS NOT NULL) AS {c}" for _, c in _ATTRS)}
FROM per_floor GROUP BY imprv_id
"""

# Columns of the building summary other than the appraisal year.
_SUMMARY_VALUE_COLUMNS = [
    "prop_id", "imprv_id", "situs_num", "situs_street_prefx", "situs_street", "situs_street_suffix", "situs_unit",
    "situs_city", "situs_zip", "appraised_val", "area_1st", "area_2nd", "area_3rd", "area_4th", "area_5th",
    "area_addl", "area_hvac", "num_floors", "highest_floor", "main_area", "yr_built", "foundation", "grade_factor",
    "roof_covering", "roof_style", "shape_factor", "ceiling_factor", "land_acres", "imprv_val", "imprv_state_cd",
    "abs_subdv_cd", "hood_cd", "block", "land_hstd_val", "land_non_hstd_val", "imprv_hstd_val",
    "imprv_non_hstd_val", "market_value", "ten_percent_cap", "assessed_val", "imprv_homesite",
    "imprv_homesite_pct", "en_exempt", "pc_exempt", "so_exempt", "eco_exempt"]

SUMMARY_CONSTANT_COLUMNS_SQL = f"""
WITH s AS ({SINGLE_FAMILY_SUMMARY_SQL}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM s"
                         for c in _SUMMARY_VALUE_COLUMNS)})
SELECT column_name, distinct_values FROM c WHERE distinct_values <= 1
"""


def _layout_failures(file_name: str, table: str, fields: list[tuple[str, str]]) -> str:
    """Per numeric field of a layout-cut export: non-blank texts whose typed value is null."""
    numeric = [(n, t) for n, t in fields if t != "VARCHAR"]
    failed = " ".join(f"WHEN '{n}' THEN ({_typed('txt', n, t)}) IS NULL" for n, t in numeric)
    names = ", ".join(f"'{n}'" for n, _ in numeric)
    return f"""
SELECT '{file_name}' AS file_name, field_name, count(*) AS failures, min(txt) AS example FROM (
  SELECT a.field_name, {_cut('a.start_pos', 'a.end_pos - a.start_pos + 1', 'l.line')} AS txt
  FROM {table} l JOIN appraisal_layout a ON a.file_name = '{file_name}' AND a.field_name IN ({names}))
WHERE txt IS NOT NULL AND (CASE field_name {failed} END)
GROUP BY field_name"""


def _detail_failures() -> str:
    parts = []
    for name, start, width in _DETAIL_LAYOUT:
        if name not in _DETAIL_TYPES and name != "imprv_det_area":
            continue
        text = _cut(str(start), str(width))
        typed = _detail_column(name, start, width).rsplit(" AS ", 1)[0]
        parts.append(f"SELECT '{name}' AS field_name, {text} AS txt, ({typed}) IS NULL AS bad FROM detail_lines")
    return f"""
SELECT 'IMP_DET' AS file_name, field_name, count(*) AS failures, min(txt) AS example
FROM ({" UNION ALL ".join(parts)}) WHERE txt IS NOT NULL AND bad GROUP BY field_name"""


INGEST_PARSE_FAILURES_SQL = " UNION ALL ".join([
    _layout_failures("PROP", "property_lines", _INGEST_PROPERTY_FIELDS),
    _layout_failures("IMP_INFO", "improvement_lines", _INGEST_BUILDING_FIELDS),
    _detail_failures(),
    _layout_failures("IMP_ATR", "attribute_lines", _INGEST_ATTRIBUTE_FIELDS)])

ZIP_LOAD_PICK_UNCERTAINTY_SQL = _BRUTE_FORCE_MATCH_SQL + """,
d AS (SELECT prop_id, situs_zip, candidates, unnest(ids) AS bldg_id FROM m WHERE candidates > 0 AND situs_zip IS NOT NULL),
e AS (SELECT d.situs_zip, d.prop_id, p.timestamp, avg(p.out_electricity_total_energy_consumption) AS mean,
             var_pop(p.out_electricity_total_energy_consumption) AS variance, count(*) = max(candidates) AS whole
      FROM d JOIN load_profiles p USING (bldg_id) GROUP BY d.situs_zip, d.prop_id, p.timestamp),
t AS (SELECT situs_zip, count(DISTINCT prop_id) AS homes FROM d GROUP BY situs_zip)
SELECT e.situs_zip, e.timestamp, max(t.homes) AS homes,
       CASE WHEN count_if(whole) = max(t.homes) THEN sum(mean) END AS expected_kwh,
       CASE WHEN count_if(whole) = max(t.homes) THEN sqrt(sum(variance)) END AS sd_kwh
FROM e JOIN t USING (situs_zip) GROUP BY e.situs_zip, e.timestamp
"""

ASSIGNMENT_REFRESH_SQL = f"""
WITH o AS ({ARCHETYPE_ASSIGNMENT_SQL.replace("2023", "2022")}), n AS ({ARCHETYPE_ASSIGNMENT_SQL})
SELECT coalesce(n.prop_id, o.prop_id) AS prop_id,
       CASE WHEN n.prop_id IS NULL THEN o.situs_zip ELSE n.situs_zip END AS situs_zip,
       CASE WHEN o.prop_id IS NULL THEN 'new' WHEN n.prop_id IS NULL THEN 'gone'
            WHEN o.selected_bldg_id IS NOT DISTINCT FROM n.selected_bldg_id THEN 'kept' ELSE 'changed' END AS status,
       o.selected_bldg_id AS old_bldg_id, n.selected_bldg_id AS new_bldg_id
FROM o FULL JOIN n ON o.prop_id = n.prop_id
"""

PARCELS_WITHOUT_PROPERTY_SQL = f"""
WITH p AS (SELECT prop_id, situs_zip, shape_area FROM parcels
           UNION ALL SELECT prop_id, situs_zip, shape_area FROM new_parcels),
k AS (SELECT prop_id FROM ({INGEST_PROPERTIES_SQL}) WHERE prop_id IS NOT NULL)
SELECT situs_zip, count_if(prop_id IS NULL)::BIGINT AS no_account_parcels,
       count_if(prop_id IS NOT NULL)::BIGINT AS unknown_account_parcels,
       coalesce(sum(shape_area) FILTER (WHERE prop_id IS NULL), 0) AS no_account_area,
       coalesce(sum(shape_area) FILTER (WHERE prop_id IS NOT NULL), 0) AS unknown_account_area
FROM p WHERE prop_id IS NULL OR prop_id NOT IN (SELECT prop_id FROM k) GROUP BY situs_zip
"""


# Every home beside every other of its neighbourhood and vintage.
APPRAISAL_COMPARABLES_SQL = f"""
WITH s AS ({SINGLE_FAMILY_SUMMARY_SQL}), k AS ({_HOME_KEYS_SQL}),
h AS (SELECT prop_id, s.hood_cd, k.vintage, s.main_area, s.appraised_val / s.main_area AS value
      FROM k JOIN s USING (prop_id)
      WHERE k.vintage IS NOT NULL AND s.hood_cd IS NOT NULL AND s.appraised_val IS NOT NULL AND s.main_area > 0),
r AS (SELECT a.prop_id, b.prop_id AS other, b.value,
             row_number() OVER (PARTITION BY a.prop_id ORDER BY abs(a.main_area - b.main_area), b.prop_id) AS place
      FROM h a JOIN h b ON a.hood_cd = b.hood_cd AND a.vintage = b.vintage AND a.prop_id <> b.prop_id),
c AS (SELECT prop_id, list(other ORDER BY place) AS others, median(value) AS middle FROM r WHERE place <= 5 GROUP BY prop_id)
SELECT h.prop_id, hood_cd, vintage, value AS value_per_sqft, coalesce(others, []) AS comparables,
       middle AS median_per_sqft, CASE WHEN middle <> 0 THEN value / middle END AS ratio
FROM h LEFT JOIN c USING (prop_id)
"""

# Every ZIP beside all others, hour by hour.
UNMETERED_ZIP_LOAD_SQL = f"""
WITH t AS ({TYPICAL_YEAR_SQL}), model AS ({MODEL_COMMON_YEAR_SQL}),
g AS (SELECT zip, count(DISTINCT spid) AS groups FROM t GROUP BY zip),
m AS (SELECT t.zip, t.ts, CASE WHEN count(metered_typical) = any_value(groups) THEN sum(metered_typical) END AS metered_kwh
      FROM t JOIN g USING (zip) GROUP BY t.zip, t.ts),
r AS (SELECT situs_zip, model.ts, modelled_kwh, metered_kwh
      FROM model LEFT JOIN m ON m.zip = model.situs_zip AND m.ts = model.ts),
k AS (SELECT * FROM r WHERE modelled_kwh IS NOT NULL AND metered_kwh IS NOT NULL),
o AS (SELECT r.situs_zip, r.ts, count(*) AS n, sum(k.metered_kwh) / nullif(sum(k.modelled_kwh), 0) AS factor
      FROM r JOIN k ON k.ts = r.ts AND k.situs_zip <> r.situs_zip GROUP BY r.situs_zip, r.ts)
SELECT r.situs_zip, r.ts, modelled_kwh, metered_kwh, coalesce(n, 0) AS reference_zips, factor,
       modelled_kwh * factor AS estimated_kwh
FROM r LEFT JOIN o ON o.situs_zip = r.situs_zip AND o.ts = r.ts
"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "ingest_details": INGEST_DETAILS_SQL,
        "building_floors": BUILDING_FLOORS_SQL,
        "prune_fields": PRUNE_FIELDS_SQL,
        "layout_casts": LAYOUT_CASTS_SQL,
        "fixed_width_scan": FIXED_WIDTH_SCAN_SQL,
        "meter_ingest": METER_INGEST_SQL,
        "meter_group_totals": METER_GROUP_TOTALS_SQL,
        "meter_duplicate_hours": METER_DUPLICATE_HOURS_SQL,
        "archetype_catalogue_select": ARCHETYPE_CATALOGUE_SELECT_SQL,
        "catalogue_area_histogram": CATALOGUE_AREA_HISTOGRAM_SQL,
        "single_family_summary": SINGLE_FAMILY_SUMMARY_SQL,
        "tiered_match": TIERED_MATCH_SQL,
        "seeded_pick": SEEDED_PICK_SQL,
        "home_match_keys": _HOME_KEYS_SQL,
        "match_candidates": MATCH_CANDIDATES_SQL,
        "match_counts": MATCH_COUNTS_SQL,
        "unmatched_homes": UNMATCHED_HOMES_SQL,
        "vintage_counts": VINTAGE_COUNTS_SQL,
        "vocabulary_gaps": VOCABULARY_GAPS_SQL,
        "varying_columns": VARYING_COLUMNS_SQL,
        "candidate_count_histogram": CANDIDATE_COUNT_HISTOGRAM_SQL,
        "main_area_histogram_equal_width": MAIN_AREA_HISTOGRAM_EQUAL_WIDTH_SQL,
        "catalogue_sqft_histogram_equal_width": CATALOGUE_SQFT_HISTOGRAM_EQUAL_WIDTH_SQL,
        "home_area_histogram": HOME_AREA_HISTOGRAM_SQL,
        "home_attribute_counts": HOME_ATTRIBUTE_COUNTS_SQL,
        "archetype_shares": ARCHETYPE_SHARES_SQL,
        "archetype_assignment": ARCHETYPE_ASSIGNMENT_SQL,
        "appraisal_comparables": APPRAISAL_COMPARABLES_SQL,
        "unmetered_zip_load": UNMETERED_ZIP_LOAD_SQL,
        "zip_load": ZIP_LOAD_SQL,
        "zip_cooling_load": ZIP_COOLING_LOAD_SQL,
        "zip_load_pick_uncertainty": ZIP_LOAD_PICK_UNCERTAINTY_SQL,
        "assignment_refresh": ASSIGNMENT_REFRESH_SQL,
        "parcels_without_property": PARCELS_WITHOUT_PROPERTY_SQL,
        "needed_profiles": NEEDED_PROFILES_SQL,
        "missing_profiles": MISSING_PROFILES_SQL,
        "model_common_year": MODEL_COMMON_YEAR_SQL,
        "year_overlay": YEAR_OVERLAY_SQL,
        "model_vs_meter": MODEL_VS_METER_SQL,
        "model_vs_meter_clean": MODEL_VS_METER_CLEAN_SQL,
        "daily_load": DAILY_LOAD_SQL,
        "monthly_load": MONTHLY_LOAD_SQL,
        "mean_load": MEAN_LOAD_SQL,
        "typical_year": TYPICAL_YEAR_SQL,
        "compare_regions": COMPARE_REGIONS_SQL,
        "model_meter_monthly_gap": MODEL_METER_MONTHLY_GAP_SQL,
        "model_meter_scaling": MODEL_METER_SCALING_SQL,
        "meter_lateness_report": METER_LATENESS_REPORT_SQL,
        "county_zip_polygons": COUNTY_ZIP_POLYGONS_SQL,
        "geometry_bounds": GEOMETRY_BOUNDS_SQL,
        "summary_for_zips": SUMMARY_FOR_ZIPS_SQL,
        "ingest_properties": INGEST_PROPERTIES_SQL,
        "ingest_improvements": INGEST_IMPROVEMENTS_SQL,
        "ingest_attributes": INGEST_ATTRIBUTES_SQL,
        "property_upsert": PROPERTY_UPSERT_SQL,
        "narrow_types": NARROW_TYPES_SQL,
        "distinct_values": DISTINCT_VALUES_SQL,
        "duplicate_keys": DUPLICATE_KEYS_SQL,
        "cascade_select": CASCADE_SELECT_SQL,
        "building_attributes": BUILDING_ATTRIBUTES_SQL,
        "summary_constant_columns": SUMMARY_CONSTANT_COLUMNS_SQL,
        "ingest_parse_failures": INGEST_PARSE_FAILURES_SQL,
    }
