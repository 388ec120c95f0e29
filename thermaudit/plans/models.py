"""Learning from the graded fleet: next-class prediction, implausible readings,
estimates of missing twin temperatures.

All three train and score on Spark: statistics per group are approximate quantiles
merged map-side, and the classifier is Spark ML's multinomial logistic regression, so
nothing is gathered on the driver. Held-out rows (a fixed hash of the defect or step id)
measure each method against a simple baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermaudit.functions.grading import CLASS_NAMES
from thermaudit.operators.ordering import running_sum
from thermaudit.plans.fleet import consecutive_observations
from thermaudit.plans.grades import add_grades, graded_fleet_rows
from thermaudit.session import materialize
from thermaudit.sources.tables import InspectionTables

# Share of defects (by a fixed hash of their id) held out to measure a model.
HOLDOUT_PERCENT = 20


def _held_out(key) -> F.Column:
    return F.pmod(F.xxhash64(key, F.lit(17)), F.lit(100)) < HOLDOUT_PERCENT


_HISTORY = ("criticality_numeric", "load_factor_range", "t_observed_excess", "t_over_max_excess",
            "is_panel", "defect_type_id", "started_at", "step_id", "serious_so_far")


def _features(df: DataFrame, prefix: str = "") -> DataFrame:
    p = prefix
    return df.withColumns(
        {
            "f_class": F.col(f"{p}criticality_numeric").cast("double"),
            "f_rise": F.coalesce(F.col(f"{p}t_observed_excess").cast("double"), F.lit(0.0)),
            "f_rise_known": F.col(f"{p}t_observed_excess").isNotNull().cast("double"),
            "f_excess": F.col(f"{p}t_over_max_excess"),
            "f_motor": (F.col(f"{p}is_panel") == F.lit("MOTOR")).cast("double"),
            "f_band": F.coalesce(F.col(f"{p}load_factor_range"), F.lit("OVERLOAD")),
            "f_type": F.col(f"{p}defect_type_id").cast("string"),
            "f_serious": F.log1p(F.col(f"{p}serious_so_far").cast("double")),
        }
    )


def _pipeline() -> Pipeline:
    band = StringIndexer(inputCol="f_band", outputCol="f_band_ix", handleInvalid="keep")
    kind = StringIndexer(inputCol="f_type", outputCol="f_type_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["f_band_ix", "f_type_ix"], outputCols=["f_band_vec", "f_type_vec"],
                           handleInvalid="keep")
    vec = VectorAssembler(
        inputCols=["f_class", "f_serious", "f_rise", "f_rise_known", "f_excess", "f_motor", "f_gap", "f_band_vec", "f_type_vec"],
        outputCol="features",
    )
    lr = LogisticRegression(
        family="multinomial", labelCol="label", featuresCol="features", weightCol="weight", maxIter=50, regParam=0.01
    )
    return Pipeline(stages=[band, kind, onehot, vec, lr])


def _weighted(pairs: DataFrame) -> DataFrame:
    """Weights that give every class the same say, however rare it is."""
    sizes = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))  # a row per class
    return pairs.join(F.broadcast(sizes), "label").withColumn("weight", 1 / F.col("_n")).drop("_n")


def _serious_chance() -> Column:
    p = vector_to_array("probability")
    return F.coalesce(F.get(p, F.lit(0)), F.lit(0.0)) + F.coalesce(F.get(p, F.lit(1)), F.lit(0.0))


def next_severity_model(rows: DataFrame) -> DataFrame:
    """Risk of each defect at its next inspection, from its history.

    Training pairs are consecutive observations of a defect: the earlier one's class,
    rise, excess, load band, contact type and equipment class, the serious findings up to
    then, and the days between the two, predict the later class. Classes weigh the same in
    training, since the rare serious ones are what inspections are scheduled for. The
    predictions use a model fitted on all pairs; the measures come from the same model fitted
    without a held-out share of defects, on those: the recall of every class, whose mean is a
    third for any constant guess, and `risk_auc`, the chance that a defect found serious next
    was ranked above one that wasn't (a half for any constant guess).
    """
    dated = rows.filter(F.col("started_at").isNotNull()).withColumn("_serious", (F.col("criticality_numeric") <= 2).cast("int"))
    order = [F.col("started_at").asc(), F.col("step_id").asc()]
    columns = [c for c in _HISTORY if c != "serious_so_far"]
    rows = running_sum(dated.select("defect_id", "_serious", *columns), "_serious", order, ["defect_id"], "serious_so_far")
    # Read by every pass of the training below.
    rows = materialize(consecutive_observations(rows, list(_HISTORY)))
    pairs = _features(rows.filter(F.col("prev_step_id").isNotNull()), "prev_").withColumns(
        {
            "f_gap": F.datediff(F.to_date("started_at"), F.to_date("prev_started_at")).cast("double"),
            "label": (F.col("criticality_numeric") - 1).cast("double"),
            "_holdout": _held_out(F.col("defect_id")),
        }
    )
    train = pairs.filter(~F.col("_holdout"))
    test = _pipeline().fit(_weighted(train)).transform(pairs.filter("_holdout")).withColumn("risk", _serious_chance())
    hit = (F.col("prediction") == F.col("label")).cast("double")
    metrics = test.agg(
        *[F.avg(F.when(F.col("label") == k - 1, hit)).alias(f"recall_{name.lower()}") for k, name in CLASS_NAMES.items()]
    ).first().asDict()
    outcome = test.select("risk", (F.col("label") < 2).cast("double").alias("label"))
    metrics["risk_auc"] = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=1000).evaluate(outcome)
    # Predictions come from a model fitted on every pair; the split above only measures it.
    model = _pipeline().fit(_weighted(pairs))
    # The next visit is assumed to follow after the typical gap between visits.
    typical_gap = pairs.agg(F.percentile_approx("f_gap", 0.5).alias("g")).first()["g"] or 0.0
    latest = (
        rows.groupBy("defect_id")
        .agg(F.max_by(F.struct(*_HISTORY), F.struct("started_at", "step_id")).alias("last"))
        .select("defect_id", "last.*")
    )
    current = _features(latest).withColumn("f_gap", F.lit(float(typical_gap)))
    scored = model.transform(current).withColumn("_p", vector_to_array("probability"))
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(float(k - 1)), F.lit(v))])
    return scored.select(
        "defect_id",
        F.col("step_id").alias("last_step_id"),
        F.element_at(names, F.col("f_class") - 1).alias("last_criticality"),
        F.element_at(names, F.col("prediction")).alias("predicted_criticality"),
        F.coalesce(F.get("_p", F.lit(0)), F.lit(0.0)).alias("p_critical"),
        F.coalesce(F.get("_p", F.lit(1)), F.lit(0.0)).alias("p_emergency"),
        F.coalesce(F.get("_p", F.lit(2)), F.lit(0.0)).alias("p_developing"),
        *[F.lit(value).cast("double").alias(name) for name, value in metrics.items()],
    )


def _group_median(df: DataFrame, keys, value: str, name: str) -> DataFrame:
    """Median of `value` per group. Groups are (contact type, load band) pairs of graded
    rows, whose type exists in the fixed-size type lookup: at most four rows per type,
    so the result is broadcast."""
    return F.broadcast(df.groupBy(*keys).agg(F.percentile_approx(F.col(value), 0.5, 10_000).alias(name)))


# Readings outside these bounds cannot come from a working camera or ammeter.
AMBIENT_RANGE = (-60, 60)
OBSERVED_MAX = 600
# Degrees by which equal contacts differ anyway: what a camera resolves.
LEAST_SPREAD = 0.5


def reading_anomaly_scores(rows: DataFrame) -> DataFrame:
    """A plausibility score for every graded step, with the rules it breaks.

    `robust_z` compares the rise over ambient with similar contacts (same contact type
    and load band): |rise - median| / (1.4826 * median absolute deviation), with a
    deviation of LEAST_SPREAD at least; it is 0 where the rise isn't known. `flags`
    lists hard violations: reading below ambient, twin below ambient, ambient or
    reading out of range, zero or negative nominal current, negative measured current.
    `score` is robust_z, raised to at least 10 for any hard violation.
    """
    keys = ["defect_type_id", "load_factor_range"]
    base = rows.withColumn("_rise", F.col("t_observed_excess").cast("double"))
    med = _group_median(base, keys, "_rise", "group_median")
    dev = base.join(med, keys, "left").withColumn("_dev", F.abs(F.col("_rise") - F.col("group_median")))
    mad = _group_median(dev, keys, "_dev", "group_mad")
    scored = dev.join(mad, keys, "left")
    spread = F.greatest(F.col("group_mad") * F.lit(1.4826), F.lit(LEAST_SPREAD))
    z = F.coalesce(F.abs(F.col("_rise") - F.col("group_median")) / spread, F.lit(0.0))
    checks = [
        ("below_ambient", F.col("t_observed") < F.col("t_environment")),
        ("twin_below_ambient", F.col("t_similar_unit") < F.col("t_environment")),
        ("ambient_out_of_range", ~F.col("t_environment").between(*AMBIENT_RANGE)),
        ("observed_out_of_range", F.col("t_observed") > OBSERVED_MAX),
        ("nominal_not_positive", F.col("nominal_current") <= 0),
        ("measured_negative", F.col("measured_current") < 0),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    out = scored.select("step_id", *keys, F.col("_rise").alias("rise"), "group_median", "group_mad",
                        z.alias("robust_z"), flags.alias("flags"))
    return out.withColumn(
        "score",
        F.when(F.size("flags") > 0, F.greatest(F.coalesce(F.col("robust_z"), F.lit(0.0)), F.lit(10.0))).otherwise(
            F.col("robust_z")
        ),
    )


# Known twins that a wider group's offset counts as, when it is blended with a finer one's.
WIDER_WEIGHT = 5.0


def _twin_offsets(known: DataFrame, keys, name: str) -> DataFrame:
    """Median twin offset and number of twins per group of contact type (and load band)."""
    return known.groupBy(*keys).agg(
        F.percentile_approx("_offset", 0.5, 10_000).alias(name), F.count(F.lit(1)).alias(name + "_n")
    )


def _blend(name: str, wider: Column) -> Column:
    n = F.coalesce(F.col(name + "_n"), F.lit(0))
    return (n * F.coalesce(F.col(name), F.lit(0.0)) + WIDER_WEIGHT * wider) / (n + WIDER_WEIGHT)


def _estimate(df: DataFrame, known: DataFrame) -> DataFrame:
    """Adds `_estimate` and `method`: ambient plus a blend of the median twin-over-ambient
    offsets of the contact's type and load band, of its type and of the fleet, in which
    the finer groups weigh the more the more twins they have. `method` names the finest
    group with any."""
    fleet = known.agg(F.percentile_approx("_offset", 0.5, 10_000).alias("_fleet")).first()["_fleet"]
    fine = ["defect_type_id", "load_factor_range"]
    out = df.join(_twin_offsets(known, fine, "_fine"), fine, "left")
    out = out.join(_twin_offsets(known, fine[:1], "_type"), fine[:1], "left")
    offset = _blend("_fine", _blend("_type", F.lit(fleet).cast("double")))
    method = (
        F.when(F.col("_fine").isNotNull(), F.lit("type_and_band"))
        .when(F.col("_type").isNotNull(), F.lit("type"))
        .otherwise(F.lit("fleet"))
    )
    return out.withColumn("_estimate", F.col("t_environment").cast("double") + offset).withColumn("method", method)


def _with_offsets(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("t_similar_unit").isNotNull() & F.col("t_environment").isNotNull()).withColumn(
        "_offset", (F.col("t_similar_unit") - F.col("t_environment")).cast("double")
    )


def twin_imputation_accuracy(tables: InspectionTables) -> DataFrame:
    """Mean absolute error of the twin estimate on held-out known twins, next to the
    naive estimate 'twin = ambient'."""
    known = _with_offsets(graded_fleet_rows(tables))
    held = _held_out(F.col("step_id"))
    est = _estimate(known.filter(held), known.filter(~held))
    return est.agg(
        F.count(F.lit(1)).alias("holdout_steps"),
        F.avg(F.abs(F.col("_estimate") - F.col("t_similar_unit").cast("double"))).alias("mae"),
        F.avg(F.abs(F.col("t_environment").cast("double") - F.col("t_similar_unit").cast("double"))).alias("naive_mae"),
    )


_GRADE_OUTPUTS = (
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


def missing_twin_imputation(tables: InspectionTables) -> DataFrame:
    """Estimated twin temperature for graded steps that lack one, and the class the
    rules give with the estimate.

    The estimate is the ambient temperature plus the typical rise of the twin over
    ambient among similar contacts whose twin is known (median per contact type and
    load band, falling back to type, then fleet), rounded to 0.01 °C. The step is regraded with
    it, so medium-load contacts use the twin rule instead of the fallback; the rules
    themselves are unchanged.
    """
    rows = graded_fleet_rows(tables)
    missing = rows.filter(
        F.col("t_similar_unit").isNull() & F.col("t_observed").isNotNull() & F.col("t_environment").isNotNull()
    )
    est = _estimate(missing, _with_offsets(rows)).withColumns(
        {
            "t_similar_unit_estimate": F.round(F.col("_estimate"), 2).cast("decimal(7,2)"),
            "_criticality_before": F.col("criticality"),
            "_band": F.col("load_factor_range"),
        }
    )
    regraded = add_grades(est.drop(*_GRADE_OUTPUTS).withColumn("t_similar_unit", F.col("t_similar_unit_estimate")))
    return regraded.select(
        "step_id",
        "defect_type_id",
        F.col("_band").alias("load_factor_range"),
        "t_observed",
        "t_environment",
        "t_similar_unit_estimate",
        "method",
        F.col("_criticality_before").alias("criticality"),
        F.col("criticality").alias("criticality_with_estimate"),
    )
