"""Protocol layout: numbered register rows with sections, verdicts, photos, text lines.

These jobs take the numbered defect register of a protocol and derive the pieces a
document is assembled from, as tables: section breaks and titles, one conclusion per
entry, one row per embedded photo, the measurement statements, the debug values and
the printed forms of the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermaudit.functions.formatting import as_stored, fixed, iso_date
from thermaudit.functions.grading import CRITICAL, DEVELOPING, EMERGENCY, HIGH, MEDIUM
from thermaudit.functions.text import MOTOR, PANEL, path_segments, truthy_number, truthy_text
from thermaudit.operators.images import THERMAL, VISUAL

# Section titles by (criticality, motor/panel); any other pair is a developing panel defect.
SECTION_TITLES = {
    (CRITICAL, MOTOR): "Критические дефекты двигателей",
    (CRITICAL, PANEL): "Критические дефекты распределительных устройств",
    (EMERGENCY, MOTOR): "Аварийные дефекты двигателей",
    (EMERGENCY, PANEL): "Аварийные дефекты распределительных устройств",
    (DEVELOPING, MOTOR): "Развивающиеся дефекты двигателей",
}
DEFAULT_SECTION_TITLE = "Развивающиеся дефекты распределительных устройств"

# Required action by class, when the temperature exceeds the limit.
ACTIONS = {
    CRITICAL: "критический, незамедлительный вывод в ремонт",
    EMERGENCY: "аварийный, требуется вывод в ремонт",
    DEVELOPING: "развивающийся, требуется наблюдение",
}
WITHIN_NORM_TEXT = "Температура в пределах нормы"


def section_title(criticality, is_panel):
    title = F.lit(DEFAULT_SECTION_TITLE)
    for (crit, kind), text in reversed(list(SECTION_TITLES.items())):
        title = F.when((criticality == F.lit(crit)) & (is_panel == F.lit(kind)), F.lit(text)).otherwise(title)
    return title


# Register columns that each layout reads.
LISTING_COLUMNS = ("step_id", "row_no", "criticality", "is_panel", "full_equipment_name")
VERDICT_COLUMNS = ("step_id", "t_max", "t_observed", "t_sticker", "t_over_max_excess", "criticality")
PHOTO_COLUMNS = ("step_id", "row_no", "visual_image_ids", "thermal_image_ids")
READING_COLUMNS = (
    "step_id",
    "t_observed",
    "t_environment",
    "t_similar_unit",
    "t_max",
    "t_excess",
    "measured_current",
    "nominal_current",
    "t_observed_excess_50",
    "t_observed_excess_100",
)
FINDING_COLUMNS = (
    *READING_COLUMNS,
    "row_no",
    "is_test_ready",
    "is_sticker_present",
    "t_sticker",
    "t_sticker_min",
    "t_observed_excess",
    "load_factor_range",
)
PRINTED_COLUMNS = (*READING_COLUMNS, "t_over_max_excess")


def register_listing(register: DataFrame) -> DataFrame:
    """Row numbers, section starts and titles, and the equipment path as display lines.

    A section starts on row 1 and wherever (criticality, is_panel) differs from the
    previous row; the previous row is found by an equi-join on row_no - 1.
    """
    prev = register.select(
        (F.col("row_no") + 1).alias("row_no"),
        F.col("criticality").alias("_prev_crit"),
        F.col("is_panel").alias("_prev_panel"),
    )
    rows = register.join(prev, "row_no", "left")
    changed = ~F.col("criticality").eqNullSafe(F.col("_prev_crit")) | ~F.col("is_panel").eqNullSafe(
        F.col("_prev_panel")
    )
    return rows.select(
        "step_id",
        "row_no",
        ((F.col("row_no") == 1) | changed).alias("section_start"),
        section_title(F.col("criticality"), F.col("is_panel")).alias("section_title"),
        path_segments(F.col("full_equipment_name")).alias("path_lines"),
    )


def defect_verdicts(register: DataFrame) -> DataFrame:
    """The conclusion of each entry: excess and required action, or within norm."""
    shown = truthy_number(F.col("t_max")) & (truthy_number(F.col("t_observed")) | truthy_text(F.col("t_sticker")))
    excess = truthy_number(F.col("t_over_max_excess"))
    kind = F.when(shown, F.when(excess, F.lit("EXCESS")).otherwise(F.lit("WITHIN_NORM")))
    action = F.lit(None).cast("string")
    for crit, text in ACTIONS.items():
        action = F.when(F.col("criticality") == F.lit(crit), F.lit(text)).otherwise(action)
    return register.select(
        "step_id",
        kind.alias("verdict_kind"),
        F.when(kind == F.lit("EXCESS"), F.col("t_over_max_excess")).alias("excess"),
        F.when(kind == F.lit("EXCESS"), action)
        .when(kind == F.lit("WITHIN_NORM"), F.lit(WITHIN_NORM_TEXT))
        .alias("action"),
    )


def photo_manifest(register: DataFrame, base_url: str) -> DataFrame:
    """One row per photo of each entry, visual before thermal, with its object address.

    An entry without photos gets one marker row at position 0.
    """

    def typed(arr, kind):
        return F.transform(
            F.coalesce(F.col(arr), F.array().cast("array<string>")),
            lambda k: F.struct(k.alias("image_key"), F.lit(kind).alias("image_type")),
        )

    photos = F.concat(typed("visual_image_ids", VISUAL), typed("thermal_image_ids", THERMAL))
    rows = register.select("step_id", "row_no", F.posexplode_outer(photos).alias("_pos", "_photo"))
    return rows.select(
        "step_id",
        "row_no",
        F.coalesce(F.col("_pos") + 1, F.lit(0)).cast("int").alias("position"),
        F.col("_photo.image_key").alias("image_key"),
        F.col("_photo.image_type").alias("image_type"),
        F.concat(F.lit(base_url), F.col("_photo.image_key")).alias("url"),
    )


def finding_lines(register: DataFrame) -> DataFrame:
    """What was found at each entry, one measurement per row, for a renderer to word:
    (step_id, row_no, line_no, kind, value, limit, unit, reading).

    The sticker comes first and always has a row: `reading` is its text as noted, `value`
    the number read from it. Camera and load measurements follow where the unit was ready
    to be tested and the value is known and not zero. `limit` is the highest allowed value.
    The load ratio, measured by nominal current, has no unit.
    """
    c, celsius, ampere = F.col, "°C", "A"
    measured = [
        # kind, value, limit, unit, whether it applies
        ("observed", c("t_observed"), c("t_max"), celsius, None),
        ("ambient", c("t_environment"), None, celsius, None),
        ("twin", c("t_similar_unit"), None, celsius, None),
        ("nominal_current", c("nominal_current"), None, ampere, None),
        ("measured_current", c("measured_current"), c("nominal_current"), ampere, None),
        ("load_ratio", c("measured_current").cast("double") / F.nullif(c("nominal_current").cast("double"), F.lit(0.0)), None, "", None),
        ("rise", c("t_observed_excess"), c("t_excess"), celsius, truthy_number(c("t_observed")) & truthy_number(c("t_environment"))),
        ("rise_half_load", c("t_observed_excess_50"), None, celsius, c("load_factor_range") == MEDIUM),
        ("rise_full_load", c("t_observed_excess_100"), c("t_excess"), celsius, c("load_factor_range") == HIGH),
    ]

    def line(kind: str, value: Column, limit: Column | None, unit: str, reading: Column | None = None) -> Column:
        number = lambda x: (F.lit(None) if x is None else x).cast("double")
        text = F.lit(None) if reading is None else reading
        return F.struct(
            F.lit(kind).alias("kind"),
            number(value).alias("value"),
            number(limit).alias("limit"),
            F.lit(unit).alias("unit"),
            text.cast("string").alias("reading"),
        )

    seen = F.coalesce(c("is_sticker_present"), F.lit(False))
    lines = [line("sticker", F.when(seen, c("t_sticker_min")), c("t_max"), celsius, F.when(seen, c("t_sticker")))]
    for kind, value, limit, unit, applies in measured:
        known = truthy_number(value) if kind != "rise" else F.lit(True)
        wanted = c("is_test_ready") & known & (F.lit(True) if applies is None else applies)
        lines.append(F.when(wanted, line(kind, value, limit, unit)))
    rows = register.select("step_id", "row_no", F.posexplode(F.array_compact(F.array(*lines))).alias("_pos", "_line"))
    return rows.select("step_id", "row_no", (c("_pos") + 1).cast("int").alias("line_no"), "_line.*")


# What a grade follows from, by the rule that uses it: the load and its band, the rise and
# its corrections against the allowed rise, the sticker against the allowed temperature,
# then the ranks both rules gave and the class taken.
GRADE_TRAIL = (
    "load_factor",
    "load_factor_range",
    "t_observed_excess",
    "t_observed_excess_medium_fallback",
    "t_observed_excess_50",
    "t_observed_excess_100",
    "t_excess",
    "t_thermal_excess",
    "t_sticker_min",
    "t_max",
    "t_sticker_excess",
    "criticality_load_numeric",
    "criticality_sticker_numeric",
    "criticality",
)


def debug_fields(register: DataFrame) -> DataFrame:
    """The values behind each entry's grade as (field_no, field, value) rows, 'N/A' where
    there is none."""
    value = lambda name: F.coalesce(F.nullif(F.col(name).cast("string"), F.lit("")), F.lit("N/A"))
    trail = [
        F.struct(F.lit(k).alias("field_no"), F.lit(name).alias("field"), value(name).alias("value"))
        for k, name in enumerate(GRADE_TRAIL, start=1)
    ]
    return register.select("step_id", "row_no", F.inline(F.array(*trail)))


def formatted_register(register: DataFrame, period_end) -> DataFrame:
    """Register values as printed: one decimal for temperatures, two for the load ratio."""
    from thermaudit.plans.params import as_date

    c = F.col
    ratio = F.when(c("nominal_current") != 0, c("measured_current").cast("double") / c("nominal_current").cast("double"))
    return register.select(
        "step_id",
        iso_date(F.lit(as_date(period_end))).alias("period_end_text"),
        fixed(c("t_observed"), 1).alias("t_observed_text"),
        fixed(c("t_environment"), 1).alias("t_environment_text"),
        fixed(c("t_similar_unit"), 1).alias("t_similar_unit_text"),
        fixed(c("t_observed") - c("t_environment"), 1).alias("rise_text"),
        fixed(c("t_observed_excess_50"), 1).alias("excess_50_text"),
        fixed(c("t_observed_excess_100"), 1).alias("excess_100_text"),
        fixed(c("t_over_max_excess"), 1).alias("over_max_text"),
        fixed(ratio, 2).alias("load_ratio_text"),
        as_stored(c("t_max")).alias("t_max_text"),
        as_stored(c("t_excess")).alias("t_excess_text"),
        as_stored(c("measured_current")).alias("measured_text"),
        as_stored(c("nominal_current")).alias("nominal_text"),
    )


# DuckDB references over the pdf register ({register} is its query).
REGISTER_LISTING_SQL = """
SELECT step_id, row_no,
  row_no = 1 OR criticality IS DISTINCT FROM lag(criticality) OVER (ORDER BY row_no)
             OR is_panel IS DISTINCT FROM lag(is_panel) OVER (ORDER BY row_no) AS section_start,
  CASE WHEN criticality = 'CRITICAL' AND is_panel = 'MOTOR' THEN 'Критические дефекты двигателей'
       WHEN criticality = 'CRITICAL' AND is_panel = 'PANEL' THEN 'Критические дефекты распределительных устройств'
       WHEN criticality = 'EMERGENCY' AND is_panel = 'MOTOR' THEN 'Аварийные дефекты двигателей'
       WHEN criticality = 'EMERGENCY' AND is_panel = 'PANEL' THEN 'Аварийные дефекты распределительных устройств'
       WHEN criticality = 'DEVELOPING' AND is_panel = 'MOTOR' THEN 'Развивающиеся дефекты двигателей'
       ELSE 'Развивающиеся дефекты распределительных устройств' END AS section_title,
  string_split(full_equipment_name, ' > ') AS path_lines
FROM ({register}) r
"""

DEFECT_VERDICTS_SQL = """
SELECT step_id, verdict_kind,
  CASE WHEN verdict_kind = 'EXCESS' THEN t_over_max_excess END AS excess,
  CASE WHEN verdict_kind = 'EXCESS' THEN
         CASE criticality WHEN 'CRITICAL' THEN 'критический, незамедлительный вывод в ремонт'
                          WHEN 'EMERGENCY' THEN 'аварийный, требуется вывод в ремонт'
                          WHEN 'DEVELOPING' THEN 'развивающийся, требуется наблюдение' END
       WHEN verdict_kind = 'WITHIN_NORM' THEN 'Температура в пределах нормы' END AS action
FROM (
  SELECT *, CASE WHEN coalesce(t_max <> 0, false)
                  AND (coalesce(t_observed <> 0, false) OR coalesce(t_sticker <> '', false))
                 THEN CASE WHEN coalesce(t_over_max_excess <> 0, false) THEN 'EXCESS' ELSE 'WITHIN_NORM' END
            END AS verdict_kind
  FROM ({register}) r
) q
"""

PHOTO_MANIFEST_SQL = """
WITH r AS (
  SELECT step_id, row_no, len(coalesce(visual_image_ids, []::VARCHAR[])) AS nv,
         list_concat(coalesce(visual_image_ids, []::VARCHAR[]), coalesce(thermal_image_ids, []::VARCHAR[])) AS keys
  FROM ({register}) q
)
SELECT step_id, row_no, CAST(i AS INTEGER) AS position, keys[i] AS image_key,
       CASE WHEN i <= nv THEN 'VISUAL' ELSE 'THERMAL' END AS image_type, $base_url || keys[i] AS url
FROM r, generate_series(1, len(keys)) AS t(i)
UNION ALL
SELECT step_id, row_no, 0, NULL, NULL, NULL FROM r WHERE len(keys) = 0
"""

FORMATTED_REGISTER_SQL = """
SELECT step_id, strftime(CAST($period_end AS DATE), '%Y-%m-%d') AS period_end_text,
  printf('%.1f', CAST(t_observed AS DOUBLE)) AS t_observed_text,
  printf('%.1f', CAST(t_environment AS DOUBLE)) AS t_environment_text,
  printf('%.1f', CAST(t_similar_unit AS DOUBLE)) AS t_similar_unit_text,
  printf('%.1f', CAST(t_observed - t_environment AS DOUBLE)) AS rise_text,
  printf('%.1f', t_observed_excess_50) AS excess_50_text,
  printf('%.1f', t_observed_excess_100) AS excess_100_text,
  printf('%.1f', t_over_max_excess) AS over_max_text,
  CASE WHEN nominal_current <> 0 THEN printf('%.2f', CAST(measured_current AS DOUBLE) / CAST(nominal_current AS DOUBLE)) END AS load_ratio_text,
  CAST(t_max AS VARCHAR) AS t_max_text, CAST(t_excess AS VARCHAR) AS t_excess_text,
  CAST(measured_current AS VARCHAR) AS measured_text, CAST(nominal_current AS VARCHAR) AS nominal_text
FROM ({register}) r
"""
