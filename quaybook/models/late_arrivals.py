"""Late arrival prediction for planned transport legs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.dates import TimestampLike, timestamp_lit
from quaybook.functions.money import zero_if_null
from quaybook.models.features import TRAINING_CUTOFF
from quaybook.operators.joins import all_not_null
from quaybook.plans.shipments.parties import with_carrier
from quaybook.plans.shipments.schedules import explode_consol_legs
from quaybook.sources.scratch import materialize, temporary_path
from quaybook.sources.tables import Source, open_tables

CATEGORICAL_FEATURES = (
    "carrier_pk",
    "jk_transportmode",
    "jw_rl_nkloadport",
    "jw_rl_nkdiscport",
)

# Standard deviation of the Gaussian prior on each coefficient, in log-odds. Shrinks rare carriers and ports
# toward the average.
PRIOR_STDDEV = 0.5


def _fit_model(train_df: DataFrame, num_legs: int) -> LogisticRegressionModel:
    reg_param = 1 / (num_legs * PRIOR_STDDEV**2)
    model = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, maxIter=25
    ).fit(train_df)
    # A newly fitted model references the session, which is not always serializable. Save and reload to drop it.
    path = temporary_path(train_df.sparkSession)
    model.save(path)
    return LogisticRegressionModel.load(path)


def late_arrival_risk(
    spark: SparkSession, source: Source, cutoff: TimestampLike = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of arriving over 24 hours late for each leg scheduled to depart on or after ``cutoff``.

    A logistic regression on carrier, mode and ports is trained on legs that arrived before the cutoff. The training
    data is pre-aggregated to one weighted row per feature combination and label, so iterations do not scan every leg.
    """
    tables = open_tables(spark, source)
    legs = explode_consol_legs(with_carrier(tables, tables.consols)).filter(
        all_not_null("jw_etd", "jw_eta")
    )
    legs = legs.withColumn(
        "was_late", F.col("jw_ata") > F.col("jw_eta") + F.expr("INTERVAL 24 HOURS")
    )
    train_df = materialize(
        legs.filter(
            (F.col("jw_etd") < timestamp_lit(cutoff))
            & (F.col("jw_ata") < timestamp_lit(cutoff))
        )
        .groupBy(*CATEGORICAL_FEATURES, F.col("was_late").cast("int").alias("label"))
        .count()
    )
    planned_legs = legs.filter(F.col("jw_etd") >= timestamp_lit(cutoff)).select(
        "jk_pk", "leg_position", "was_late", *CATEGORICAL_FEATURES
    )
    num_arrived, num_late = train_df.agg(
        zero_if_null(F.sum("count")),
        zero_if_null(F.sum(F.col("count") * F.col("label"))),
    ).first()
    if 0 < num_late < num_arrived:
        hasher = FeatureHasher(
            numFeatures=2**14,
            inputCols=CATEGORICAL_FEATURES,
            categoricalCols=CATEGORICAL_FEATURES,
            outputCol="features",
        )
        planned_legs = _fit_model(hasher.transform(train_df), num_arrived).transform(
            hasher.transform(planned_legs)
        )
        risk = vector_to_array("probability")[1]
    else:
        risk = F.lit((num_late + 1) / (num_arrived + 2))
    return planned_legs.select("jk_pk", "leg_position", "was_late", risk.alias("risk"))
