"""Predict which order requests the broker will reject, so they can be fixed before submission.

All features are available at request time: the request's own fields and point-in-time symbol metadata.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    from_json,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    pmod,
    rint,
    signum,
    when,
    xxhash64,
)

from tradelake.functions.numbers import is_valid, zero_if_null, finite_positive_or_null
from tradelake.functions.trading import side_to_order_type
from tradelake.operators.quotes import with_metadata_as_of
from tradelake.operators.receipts import ACCEPTED_RETCODES, with_parsed_reply
from tradelake.staging import cached

# Each feature value gets a weight, so cardinality must be bounded: strategy IDs are hashed into a fixed number of
# buckets, and magnitudes are clipped to twenty orders of magnitude in either direction.
_STRATEGY_GROUPS = 512
_MAGNITUDE_LIMIT = 40

# L2 regularization strength, in neutral pseudo-requests. Shrinks weights towards 0 so rare features cannot dominate.
_PRIOR_REQUESTS = 8

_EXAMPLES_PER_TASK = 200_000
_REQUEST_COLUMNS = (
    "symbol",
    "time",
    "side",
    "volume",
    "price",
    "sl_ratio",
    "tp_ratio",
    "magic",
)
_METADATA_COLUMNS = [
    "volume_min",
    "volume_max",
    "volume_step",
    "trade_stops_level",
    "point",
]


def with_rejection_label(requests: DataFrame) -> DataFrame:
    """Filter to requests with a broker return code and add a boolean ``rejected`` label."""
    parsed = with_parsed_reply(requests.filter(~col("dry_run") & isnull("error")))
    # Explode zero or one label instead of filtering: predicate pushdown would duplicate the JSON parsing.
    labels = when(isnotnull("retcode"), array(~col("retcode").isin(*ACCEPTED_RETCODES)))
    return parsed.select(*requests.columns, explode(labels).alias("rejected"))


@dataclass(frozen=True)
class RejectionModel:
    """Logistic scorecard: the log odds of rejection are ``intercept`` plus the weights of a request's features.

    Features have readable names like ``hour=22`` or ``volume_rule=off step``, so the weights also explain rejections.
    """

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, labeled_requests: DataFrame, symbol_metadata: DataFrame
    ) -> RejectionModel:
        """Fit a logistic regression to the output of ``with_rejection_label``.

        Requests with identical features and label are aggregated into one weighted example. If the training
        data lacks either class, return an intercept-only model.
        """
        featurized = _with_features(
            labeled_requests, symbol_metadata, keep=["rejected"]
        )
        with cached(
            featurized.groupBy(
                "traits", col("rejected").cast("double").alias("label")
            ).count()
        ) as examples:
            totals = (
                count("*"),
                zero_if_null(F.sum("count")),
                zero_if_null(F.sum(col("count") * col("label"))),
            )
            example_count, request_count, rejection_count = examples.agg(
                *totals
            ).first()
            if rejection_count in (0, request_count):
                return cls(
                    math.log(
                        (rejection_count + 1) / (request_count - rejection_count + 1)
                    )
                )
            vocabulary = sorted(
                feature
                for (feature,) in examples.select(explode("traits"))
                .distinct()
                .collect()
            )
            encoder = CountVectorizerModel.from_vocabulary(
                vocabulary, inputCol="traits", outputCol="features"
            )
            estimator = GeneralizedLinearRegression(
                family="binomial",
                weightCol="count",
                regParam=_PRIOR_REQUESTS / request_count,
                tol=1e-3,
            )
            model = estimator.fit(
                encoder.transform(
                    examples.coalesce(math.ceil(example_count / _EXAMPLES_PER_TASK))
                )
            )
        return cls(
            model.intercept,
            dict(zip(vocabulary, model.coefficients.toArray().tolist(), strict=True)),
        )

    def score(
        self, requests: DataFrame, symbol_metadata: DataFrame, keep: list[str]
    ) -> DataFrame:
        """Return the ``keep`` columns of each request with its predicted rejection ``probability``."""
        weights = from_json(lit(json.dumps(self.weights)), "map<string, double>")
        log_odds = aggregate(
            "traits",
            lit(self.intercept),
            lambda acc, feature: acc + zero_if_null(weights[feature]),
        )
        probability = 1 / (1 + exp(-log_odds))
        return _with_features(requests, symbol_metadata, keep).select(
            *keep, probability.alias("probability")
        )


def _with_features(
    requests: DataFrame, symbol_metadata: DataFrame, keep: list[str]
) -> DataFrame:
    volume = finite_positive_or_null("volume")
    min_volume = finite_positive_or_null("volume_min")
    steps = (volume - min_volume) / finite_positive_or_null("volume_step")
    features = {
        "hour": hour("time"),
        "strategy_group": pmod(xxhash64("magic"), lit(_STRATEGY_GROUPS)),
        "side_known": side_to_order_type("side").isNotNull(),
        "lots": _magnitude_bucket(volume),
        "minimum_lots": _magnitude_bucket(volume / min_volume),
        "volume_rule": (
            when(volume < min_volume, "below minimum")
            .when(volume > finite_positive_or_null("volume_max"), "above maximum")
            .when(F.abs(steps - rint(steps)) > 1e-6, "off step")
        ),
        "stop": _distance_bucket("sl_ratio"),
        "target": _distance_bucket("tp_ratio"),
        "stop_too_close": finite_positive_or_null("sl_ratio") * col("price")
        < col("trade_stops_level") * col("point"),
    }
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    df = with_metadata_as_of(
        requests.select(*dict.fromkeys([*keep, *_REQUEST_COLUMNS])),
        symbol_metadata,
        _METADATA_COLUMNS,
    )
    return df.select(*keep, array(*tokens).alias("traits"))


def _magnitude_bucket(value: Column) -> Column:
    """Bucket a value on a log10 scale, with two buckets per order of magnitude."""
    bucket = floor(log10(value) * 2)
    return signum(bucket).cast("int") * least(F.abs(bucket), lit(_MAGNITUDE_LIMIT))


def _distance_bucket(ratio_column: str) -> Column:
    is_valid_ratio = is_valid(ratio_column) & (col(ratio_column) < 1)
    bucket = _magnitude_bucket(col(ratio_column)).cast("string")
    return (
        when(zero_if_null(ratio_column) == 0, "none")
        .when(is_valid_ratio, bucket)
        .otherwise("impossible")
    )
