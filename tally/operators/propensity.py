"""Purchase propensity of session segments, learned with Spark ML.

Features come only from a segment's engagement and traffic attributes:

* ``session_engaged`` (0 when unknown),
* ``log1p(engagement_time_msec)`` and its quantile bin (one-hot), so the
  model can follow a non-linear response to engagement time,
* traffic source, medium and campaign, each value hashed to one of a fixed
  number of features, so that no vocabulary is needed; NULL has none.

An unregularised logistic regression with intercept is fitted on all
segments; at its optimum the mean predicted probability equals the observed
purchase rate.  Training is distributed (each optimiser step is one
aggregation over the stored feature rows); scoring is a per-row projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialize

CATEGORIES = ("source", "medium", "event_campaign")
HASHED_FEATURES = 1 << 14
ENGAGEMENT_BINS = 32


def feature_rows(segments: DataFrame) -> DataFrame:
    """Segments with the raw feature columns the model pipeline encodes."""
    return segments.withColumns(
        {
            "_engaged": F.coalesce(F.col("session_engaged").cast("double"), F.lit(0.0)),
            "_log_msec": F.log1p(F.greatest(F.col("engagement_time_msec").cast("double"), F.lit(0.0))),
            "_label": F.col("purchase").cast("double"),
        }
    )


def propensity_pipeline(max_iter: int = 100) -> Pipeline:
    """Encoders, assembler and logistic regression over ``feature_rows`` columns."""
    hashed = FeatureHasher(inputCols=list(CATEGORIES), outputCol="_traffic", numFeatures=HASHED_FEATURES)
    bins = QuantileDiscretizer(
        inputCol="_log_msec", outputCol="_msec_bin", numBuckets=ENGAGEMENT_BINS, handleInvalid="keep"
    )
    onehot = OneHotEncoder(inputCols=["_msec_bin"], outputCols=["_msec_bin_v"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["_engaged", "_log_msec", "_msec_bin_v", "_traffic"], outputCol="_features"
    )
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=0.0, tol=1e-9
    )
    return Pipeline(stages=[hashed, bins, onehot, assemble, model])


def purchase_propensity(segments: DataFrame, max_iter: int = 100) -> DataFrame:
    """Each segment with its learned purchase probability ``p_purchase``."""
    rows = materialize(feature_rows(segments))
    scored = propensity_pipeline(max_iter).fit(rows).transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    keys = ["event_date", "source", "medium", "event_campaign", "session_id", "user_pseudo_id"]
    return scored.select(*keys, "purchase", p.alias("p_purchase"))
