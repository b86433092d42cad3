"""Detect providers whose billing is anomalous for their specialty.

Three signals are measured per claim: price, procedure code rarity, and edit count. Each is aggregated per provider
into a count (`claims`), a `mean` and a sum of squared deviations (`squares`). These statistics are sufficient to
compute both the specialty baselines and each provider's z-scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.sql import struct
from rowtide.model import CLAIMS, FEED, Feed
from rowtide.operators.conformed import live
from rowtide.operators.records import SOURCE_ORDER, decode_table_changes
from rowtide.operators.sequence import with_window_measures, sum_before
from rowtide.operators.skew import join_lookups
from rowtide.sources.scratch import checkpointed

_SIGNALS = ("price", "code_mix", "edits")


def score_billing_anomalies(
    conformed: DataFrame, providers: DataFrame, records: DataFrame, feed: Feed = FEED
) -> DataFrame:
    """Rank providers that have claims by how far they exceed their specialty's baseline.

    `anomaly_score` is the L2 norm of the positive z-scores, and `main_signal` is the signal with the highest z-score.
    """
    specialties = providers.select("provider_npi", "specialty")
    edit_signal = _compute_edit_signal(records, feed).join(specialties, "provider_npi")
    signals = checkpointed(
        _compute_billing_signals(conformed, specialties).unionByName(edit_signal)
    )
    sum_of_squares_expr = " + ".join(
        f"pow(greatest({signal}_z, 0), 2)" for signal in _SIGNALS
    )
    signal_structs = ", ".join(
        f"struct({signal}_z AS z, '{signal}' AS name)" for signal in _SIGNALS
    )
    scored = _compute_z_scores(signals).selectExpr(
        "*",
        f"sqrt({sum_of_squares_expr}) AS anomaly_score",
        f"IF(anomaly_score > 0, greatest({signal_structs}).name, NULL) AS main_signal",
        "-anomaly_score AS descending",
    )
    ranked = with_window_measures(
        scored, [], ["descending", "provider_npi"], ahead=sum_before("1")
    )
    return ranked.selectExpr(
        "* EXCEPT (descending, ahead)", "ahead + 1 AS anomaly_rank"
    )


def _compute_z_scores(signals: DataFrame) -> DataFrame:
    """Return one row per provider with a z-score for each signal, or 0 if it has no claims for that signal.

    The variance combines between-provider variance and sampling variance, so a provider does not become an outlier
    just because its claim count is very low or very high.
    """
    signals = signals.selectExpr("*", "struct(specialty, signal) AS peers")
    baselines = signals.groupBy("peers").agg(
        expr("avg(mean) AS usual"),
        expr("coalesce(try_divide(sum(squares), sum(claims - 1)), 0) AS within"),
        expr("var_pop(mean) AS spread"),
        expr("avg(1 / claims) AS noise"),
    )
    return (
        join_lookups(signals, {"peers": baselines}, spread_by="provider_npi")
        .selectExpr(
            "*", "greatest(spread - within * noise, 0) + within / claims AS variance"
        )
        .selectExpr(
            "*", "IF(variance > 1e-12, (mean - usual) / sqrt(variance), 0) AS z"
        )
        .groupBy("provider_npi", "specialty")
        .agg(
            expr("sum(IF(signal = 'price', claims, 0)) AS billed_claims"),
            expr("sum(IF(signal = 'edits', claims, 0)) AS logged_claims"),
            *(
                expr(f"round(sum(IF(signal = '{signal}', z, 0)), 6) AS {signal}_z")
                for signal in _SIGNALS
            ),
        )
    )


def _compute_billing_signals(conformed: DataFrame, specialties: DataFrame) -> DataFrame:
    """Compute the 'price' and 'code_mix' signals from live claims.

    'price' is the log billed amount minus the specialty's baseline for the procedure code, and 'code_mix' is the code's
    rarity within the specialty. Both baselines weight providers equally, so a high-volume provider cannot dominate.
    """
    provider_code_stats = checkpointed(
        live(conformed)
        .filter("billed_amount > 0")
        .groupBy("provider_npi", "procedure_code")
        .agg(
            expr("count(*) AS claims"),
            expr("avg(ln(billed_amount)) AS price"),
            expr("var_pop(ln(billed_amount)) AS scatter"),
        )
        .join(specialties, "provider_npi")
        .selectExpr(
            "*", "claims / sum(claims) OVER (PARTITION BY provider_npi) AS vote"
        )
        .selectExpr("*", "struct(specialty, procedure_code) AS code")
    )
    baselines = provider_code_stats.groupBy("code").agg(
        expr("avg(price) AS usual_price"), expr("sum(vote) AS votes")
    )
    unpivot_expr = """inline(array(
        struct('price' AS signal, price - usual_price AS figure, scatter AS variance),
        struct('code_mix' AS signal, -ln(votes) AS figure, 0D AS variance)))"""
    return (
        join_lookups(provider_code_stats, {"code": baselines}, spread_by="provider_npi")
        .selectExpr("provider_npi", "specialty", "claims AS weight", unpivot_expr)
        .groupBy("provider_npi", "specialty", "signal")
        .agg(
            expr("sum(weight) AS claims"),
            expr("sum(weight * figure) / sum(weight) AS mean"),
            expr("sum(weight * (variance + figure * figure)) AS raw_squares"),
        )
        .selectExpr(
            "* EXCEPT (raw_squares)", "raw_squares - claims * mean * mean AS squares"
        )
    )


def _compute_edit_signal(records: DataFrame, feed: Feed) -> DataFrame:
    """Compute the 'edits' signal from the number of updates and deletes per claim.

    Counts are log-scaled so that a single claim stuck in an update loop cannot dominate.
    """
    latest_provider_expr = f"max_by(provider_npi, {struct(SOURCE_ORDER)}) FILTER (WHERE provider_npi IS NOT NULL)"
    return (
        decode_table_changes(records, CLAIMS, CLAIMS.pick("provider_npi"), feed)
        .distinct()
        .groupBy("id")
        .agg(
            expr(f"{latest_provider_expr} AS provider_npi"),
            expr("log1p(count_if(cdc_op IN ('UPDATE', 'DELETE'))) AS edits"),
        )
        .groupBy("provider_npi")
        .agg(
            expr("count(*) AS claims"),
            expr("avg(edits) AS mean"),
            expr("var_pop(edits) * count(*) AS squares"),
        )
        .selectExpr("*", "'edits' AS signal")
    )
