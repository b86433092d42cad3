"""Denial prediction, payment prediction and provider clustering, trained on the cluster with Spark ML.

To prevent target leakage, the predictive models train only on claims created before a cutoff and use only features
that are known at submission.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rowtide.functions.sql import literal
from rowtide.operators.conformed import live
from rowtide.operators.skew import join_lookups
from rowtide.sources.scratch import checkpointed

_CATEGORICAL_COLUMNS = [
    "claim_type",
    "plan_id",
    "procedure_code",
    "specialty",
    "network_flag",
]

# Feature hashing avoids building a vocabulary and needs no special handling for unseen categories.
_NUM_HASHED_FEATURES = 1 << 14


def _add_provider_features(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Join provider features to claims, and treat null categorical values as a separate category."""
    joined = join_lookups(
        claims,
        {"provider_npi": providers.select("provider_npi", "specialty", "network_flag")},
        "claim_id",
    )
    return joined.fillna("(missing)", _CATEGORICAL_COLUMNS)


def _hash_features(df: DataFrame, columns: list[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(df)


def _add_predicted_probability(
    df: DataFrame,
    training_df: DataFrame,
    feature_columns: list[str],
    output_column: str,
    prior: float,
) -> DataFrame:
    """Add the probability that the binary `label` is 1 as `output_column`, using logistic regression weighted by `count`.

    If the training data has fewer than two classes, fall back to the positive rate, smoothed with a pseudocount of
    `prior` per class. With no training data and a zero prior, the probability is 1.
    """
    total_count, positive_count = training_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if not 0 < positive_count < total_count:
        return df.withColumn(
            output_column,
            lit(
                (positive_count + prior) / (total_count + 2 * prior)
                if total_count + prior
                else 1.0
            ),
        )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=2 / total_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    predictions = estimator.fit(_hash_features(training_df, feature_columns)).transform(
        _hash_features(df, feature_columns)
    )
    return predictions.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_column)
    )


def predict_denial_risk(
    claims: DataFrame, providers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the denial probability of each claim created at or after `cutoff`, using logistic regression.

    Training claims with identical features and labels are aggregated into weighted rows, so each optimizer iteration
    scans only the distinct combinations. Regularization acts as a fixed prior on each category, and its influence
    decreases as the training data grows.
    """
    feature_columns = [*_CATEGORICAL_COLUMNS, "undiagnosed", "size", "delay"]
    features_df = _add_provider_features(claims, providers).selectExpr(
        "claim_id",
        "created_at",
        "CASE claim_status WHEN 'DENIED' THEN true WHEN 'APPROVED' THEN false END AS denied",
        *_CATEGORICAL_COLUMNS,
        "diagnosis_code IS NULL AS undiagnosed",
        "round(4 * log10(least(greatest(billed_amount, 10), 100000))) / 4 - 2 AS size",
        "round(log2(least(greatest(datediff(date(created_at), service_date), 1), 365))) / 4 AS delay",
    )
    labelled_df = features_df.filter(
        f"created_at < {literal(cutoff)} AND denied IS NOT NULL"
    )
    training_df = checkpointed(
        labelled_df.groupBy(*feature_columns, expr("double(denied) AS label")).count()
    )
    scoring_df = features_df.filter(f"created_at >= {literal(cutoff)}")
    predictions = _add_predicted_probability(
        scoring_df, training_df, feature_columns, "denial_probability", prior=1
    )
    return predictions.select("claim_id", "denied", "denial_probability")


def _add_predicted_log_paid_ratio(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add the predicted log paid-to-billed ratio as `log_share`, using ridge regression.

    The model is fitted in log space because fee schedule, network discount and plan cost sharing are multiplicative.
    """
    total_count, min_label, max_label = (
        training_df.selectExpr("sum(count)", "min(log_share)", "max(log_share)")
        .fillna(0)
        .first()
    )
    if max_label - min_label < 1e-9:
        return df.withColumn("log_share", lit(min_label))
    estimator = LinearRegression(
        labelCol="log_share",
        weightCol="count",
        regParam=0.5 / total_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    predictions = estimator.fit(
        _hash_features(training_df, _CATEGORICAL_COLUMNS)
    ).transform(_hash_features(df, _CATEGORICAL_COLUMNS))
    return predictions.select(*df.columns, col("prediction").alias("log_share"))


def predict_payments(
    claims: DataFrame, providers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the paid amount, if approved, of each claim created at or after `cutoff`.

    The prediction is the billed amount times the probability of a positive payment times the paid-to-billed ratio given
    a payment. The models train on earlier approved claims. Claims with identical features are aggregated to their
    median ratio, so that a data entry error does not dominate the fit.
    """
    actual_paid_expr = "IF(claim_status = 'APPROVED', paid_amount, NULL) AS actual_paid"
    billed_claims = _add_provider_features(
        claims.filter("billed_amount > 0"), providers
    )
    features_df = billed_claims.selectExpr(
        "claim_id",
        "created_at",
        "billed_amount",
        *_CATEGORICAL_COLUMNS,
        actual_paid_expr,
    )
    median_log_ratio_expr = "percentile_approx(ln(double(actual_paid) / double(billed_amount)), 0.5, 100) AS log_share"
    training_df = checkpointed(
        features_df.filter(
            f"created_at < {literal(cutoff)} AND actual_paid IS NOT NULL"
        )
        .groupBy(*_CATEGORICAL_COLUMNS, expr("double(actual_paid > 0) AS label"))
        .agg(expr(median_log_ratio_expr), expr("count(*) AS count"))
    )
    scored_df = _add_predicted_probability(
        features_df.filter(f"created_at >= {literal(cutoff)}"),
        training_df,
        _CATEGORICAL_COLUMNS,
        "chance",
        prior=0,
    )
    predicted_paid_expr = (
        "double(billed_amount) * chance * exp(log_share) AS predicted_paid"
    )
    predictions = _add_predicted_log_paid_ratio(
        scored_df, training_df.filter("label = 1")
    )
    return predictions.selectExpr(
        "claim_id", "billed_amount", "actual_paid", predicted_paid_expr
    )


def cluster_providers(
    conformed: DataFrame, num_clusters: int = 5, min_claims: int = 5
) -> DataFrame:
    """Cluster providers with at least `min_claims` claims by k-means on standardized volume, price and denial rate.

    Clusters are numbered in ascending order of volume.
    """
    profiles = checkpointed(
        live(conformed)
        .filter("provider_npi IS NOT NULL AND billed_amount > 0")
        .groupBy("provider_npi")
        .agg(
            expr("count(*) AS total_claims"),
            expr("avg(ln(billed_amount)) AS mean_log_billed"),
            expr("count_if(claim_status = 'DENIED') / count(*) AS denied_share"),
        )
        .filter(f"total_claims >= {min_claims}")
        .sortWithinPartitions("provider_npi")
    )
    if len(profiles.drop("provider_npi").distinct().take(2)) < 2:
        return profiles.selectExpr("*", "0 AS peer_group")
    assembler = VectorAssembler(
        inputCols=["volume", "mean_log_billed", "denied_share"], outputCol="unscaled"
    )
    unscaled_df = assembler.transform(
        profiles.selectExpr("*", "ln(total_claims) AS volume")
    )
    scaled_df = (
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
        .fit(unscaled_df)
        .transform(unscaled_df)
    )
    model = KMeans(k=num_clusters, seed=1, maxIter=40, tol=0.005).fit(scaled_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    return model.transform(scaled_df).selectExpr(
        *profiles.columns, f"array({cluster_ranks})[prediction] AS peer_group"
    )
