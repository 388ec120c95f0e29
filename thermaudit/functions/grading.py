"""Thermal grading rules as Column expressions.

A contact is graded twice: by its temperature-indicator sticker and by the thermal
camera reading corrected for electrical load. The worse (lower) rank wins:
1 CRITICAL, 2 EMERGENCY, 3 DEVELOPING.

Load bands of the ratio lf = measured / nominal current:
unknown or zero current -> OVERLOAD, lf < 0.3 LOW, lf < 0.6 MEDIUM, lf <= 1 HIGH,
otherwise OVERLOAD.

Thermal rule per band (x is the band's measure; a NULL x grades DEVELOPING):
  LOW       x = rise over ambient             rank 1 if x > 10, excess x - 10
  MEDIUM    twin known: x = (observed - twin) / lf^2 / 4
                                              rank 2 if x >= 30, excess x - 30
            twin NULL:  x = rise / 0.36 - t_excess
                                              rank 1 if x > 0, excess x
  HIGH      x = rise / lf^2 - t_excess        rank 1 if x > 30, 2 if 0 <= x <= 30
  OVERLOAD  x = rise - t_excess               rank 1 if x > 30, 2 if 0 <= x <= 30
Sticker rule: the first run of ASCII digits of the reading, s; rank 2 with excess
s - t_max when s >= t_max, else rank 3.

Thresholds are decided in exact decimal arithmetic by multiplying the ratios out
(lf = m / n), so that readings on a boundary never flip by a floating-point ulp;
doubles appear only in reported values, each computed as one division of exact
decimal terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermaudit.functions.text import first_digit_run

# Band labels and class names, as the protocol prints them.
LOW, MEDIUM, HIGH, OVERLOAD = "LOW", "MEDIUM", "HIGH", "OVERLOAD"
CRITICAL, EMERGENCY, DEVELOPING = "CRITICAL", "EMERGENCY", "DEVELOPING"
CLASS_NAMES = {1: CRITICAL, 2: EMERGENCY, 3: DEVELOPING}

# Sticker readings at or above this bound are compared and subtracted in doubles:
# exact decimals that wide would not fit Spark's 38 digits next to two fraction digits.
_WIDE_STICKER = 10 ** 15


def _d(value) -> Column:
    return F.lit(value)


def load_known(m: Column, n: Column) -> Column:
    """True when both currents are known and non-zero (a load ratio exists)."""
    return (m != 0) & (n != 0)


def load_factor(m: Column, n: Column) -> Column:
    """measured / nominal current as a double; NULL if either is NULL or zero."""
    return F.when(load_known(m, n), m.cast("double") / n.cast("double"))


def load_band(m: Column, n: Column) -> Column:
    """LOW / MEDIUM / HIGH / OVERLOAD, decided exactly on the decimal currents."""
    pm = F.when(n < 0, -m).otherwise(m)
    pn = F.abs(n)
    return (
        F.when(~load_known(m, n) | m.isNull() | n.isNull(), F.lit(OVERLOAD))
        .when(pm * 10 < pn * 3, F.lit(LOW))
        .when(pm * 10 < pn * 6, F.lit(MEDIUM))
        .when(pm <= pn, F.lit(HIGH))
        .otherwise(F.lit(OVERLOAD))
    )


def temperature_rise(observed: Column, ambient: Column) -> Column:
    """Rise of the camera reading over ambient, decimal(8,2)."""
    return observed - ambient


def sticker_reading(t_sticker: Column) -> Column:
    """First run of ASCII digits of the raw sticker text as decimal(38,0), else NULL."""
    return first_digit_run(t_sticker).try_cast("decimal(38,0)")


def _ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def rise_at_full_load(rise: Column, m: Column, n: Column) -> Column:
    """rise / lf^2: the rise scaled to nominal current (double)."""
    return F.when(load_known(m, n), _ratio(rise * n * n, m * m))


def rise_at_half_load(observed: Column, twin: Column, m: Column, n: Column) -> Column:
    """(observed - twin) / lf^2 / 4: the excess over the twin phase scaled to half load."""
    return F.when(load_known(m, n), _ratio((observed - twin) * n * n, m * m * 4))


def rise_medium_fallback(rise: Column) -> Column:
    """rise / 0.36, the medium-load estimate used when the twin reading is missing."""
    return (rise * 100).cast("double") / F.lit(36.0)


def sticker_rank(reading: Column, t_max: Column) -> Column:
    """2 (EMERGENCY) when the sticker reading reaches t_max, else 3."""
    # For an integer reading s: s >= t_max  <=>  s >= ceil(t_max); this keeps the
    # comparison within decimal(38,0).
    return F.when(reading >= F.ceil(t_max), F.lit(2)).otherwise(F.lit(3))


def sticker_excess(reading: Column, t_max: Column) -> Column:
    """reading - t_max when the reading reaches t_max, else 0 (double)."""
    exact = (reading.cast("decimal(17,0)") - t_max).cast("double")
    wide = reading.cast("double") - t_max.cast("double")
    diff = F.when(reading < F.lit(_WIDE_STICKER), exact).otherwise(wide)
    return F.when(reading >= F.ceil(t_max), diff).otherwise(F.lit(0.0))


def class_name(rank: Column) -> Column:
    """1 CRITICAL, 2 EMERGENCY, anything else DEVELOPING."""
    return (
        F.when(rank == 1, F.lit(CRITICAL)).when(rank == 2, F.lit(EMERGENCY)).otherwise(F.lit(DEVELOPING))
    )


# Columns added by `grade_stages`, in output order.
GRADE_COLUMNS = (
    "load_factor",
    "load_factor_range",
    "t_observed_excess",
    "t_sticker_min",
    "t_observed_excess_100",
    "t_observed_excess_50",
    "t_observed_excess_medium_fallback",
    "criticality_sticker_numeric",
    "criticality_load_numeric",
    "t_sticker_excess",
    "t_thermal_excess",
    "t_over_max_excess",
    "criticality_numeric",
    "criticality",
)

# Working columns of the staged grading, dropped at the end.
WORK_COLUMNS = ("_m2", "_n2", "_lk", "_t_excess", "_half_num", "_fallback_num", "_high_num", "_over_x")


def grade_stages(t_excess_scale: Column | None = None) -> list[dict[str, Column]]:
    """The grade columns as successive projections over step readings with t_max, t_excess.

    Each stage refers to columns of the previous one instead of repeating their
    expressions, so every intermediate value (band, rise, products) is computed once
    per row. `t_excess_scale` multiplies the allowed rise for a what-if review of the
    limits; the reported `t_max`, `t_excess` columns are left as they are.
    """
    c = F.col
    m, n = c("measured_current"), c("nominal_current")
    observed, ambient, twin = c("t_observed"), c("t_environment"), c("t_similar_unit")
    t_excess = c("t_excess") if t_excess_scale is None else c("t_excess") * t_excess_scale
    inputs = {
        "t_observed_excess": temperature_rise(observed, ambient),
        "t_sticker_min": sticker_reading(c("t_sticker")),
        "load_factor": load_factor(m, n),
        "load_factor_range": load_band(m, n),
        "_lk": load_known(m, n),
        "_m2": m * m,
        "_n2": n * n,
        "_t_excess": t_excess,
    }
    rise, m2, n2, lk, tx = c("t_observed_excess"), c("_m2"), c("_n2"), c("_lk"), c("_t_excess")
    measures = {
        "t_observed_excess_100": F.when(lk, _ratio(rise * n2, m2)),
        "t_observed_excess_50": F.when(lk, _ratio((observed - twin) * n2, m2 * 4)),
        "t_observed_excess_medium_fallback": rise_medium_fallback(rise),
        # MEDIUM with twin: x >= 30  <=>  (observed - twin) * n^2 - 120 * m^2 >= 0
        "_half_num": (observed - twin) * n2 - m2 * 120,
        # MEDIUM without twin: rise / 0.36 - t_excess > 0  <=>  100 * rise - 36 * t_excess > 0
        "_fallback_num": rise * 100 - tx * 36,
        # HIGH: x * m^2 = rise * n^2 - t_excess * m^2
        "_high_num": rise * n2 - tx * m2,
        # OVERLOAD: x = rise - t_excess
        "_over_x": rise - tx,
        "criticality_sticker_numeric": sticker_rank(c("t_sticker_min"), c("t_max")),
        "t_sticker_excess": sticker_excess(c("t_sticker_min"), c("t_max")),
    }
    band = c("load_factor_range")
    is_low, is_medium = band == F.lit(LOW), band == F.lit(MEDIUM)
    is_high, is_over = band == F.lit(HIGH), band == F.lit(OVERLOAD)
    twin_known = twin.isNotNull()
    half, fallback, high, over = c("_half_num"), c("_fallback_num"), c("_high_num"), c("_over_x")
    thermal = {
        "criticality_load_numeric": (
            F.when(is_low & (rise > 10), F.lit(1))
            .when(is_medium & twin_known & (half >= 0), F.lit(2))
            .when(is_medium & ~twin_known & (fallback > 0), F.lit(1))
            .when(is_high & (high > m2 * 30), F.lit(1))
            .when(is_high & (high >= 0), F.lit(2))
            .when(is_over & (over > 30), F.lit(1))
            .when(is_over & (over >= 0), F.lit(2))
            .otherwise(F.lit(3))
        ),
        "t_thermal_excess": (
            F.when(is_low & (rise > 10), (rise - 10).cast("double"))
            .when(is_medium & twin_known & (half >= 0), _ratio(half, m2 * 4))
            .when(is_medium & ~twin_known & (fallback > 0), fallback.cast("double") / F.lit(36.0))
            .when(is_high & (high > 0), _ratio(high, m2))
            .when(is_over & (over > 0), over.cast("double"))
            .otherwise(F.lit(0.0))
        ),
    }
    worst = {
        "criticality_numeric": F.least(c("criticality_sticker_numeric"), c("criticality_load_numeric")),
        "t_over_max_excess": F.greatest(c("t_sticker_excess"), c("t_thermal_excess"), F.lit(0.0)),
    }
    named = {"criticality": class_name(c("criticality_numeric"))}
    return [inputs, measures, thermal, worst, named]
