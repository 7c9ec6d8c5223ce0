"""Remote scoring jobs that build request payloads and analyse the endpoint call log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.labels import to_yes_no
from scoreflow.models.registry import Registry
from scoreflow.models.signature import WINE_SIGNATURE, Signature
from scoreflow.operators.requests import (
    MAX_REQUEST_ROWS,
    explode_answered_calls,
    validate_calls,
    columns_payload,
    group_into_requests,
    matrix_payload,
    parse_requests,
    explode_requests,
    sample_cells,
    sample_json_array,
    split_payload,
)
from scoreflow.operators.responders import Responder, model_responder, score_by_requests
from scoreflow.operators.samples import (
    filter_complete_samples,
    filter_incomplete_samples,
)
from scoreflow.operators.scoring import with_predictions
from scoreflow.partitioning import repartition_if_few_splits
from scoreflow.session import create_local_df
from scoreflow.sources.tables import read_table
from scoreflow.wine import MEASURES, MODEL_NAME, PREDICTION_COLUMN
from scoreflow.workspace import Workspace


def _build_payloads(
    spark: SparkSession,
    source: str,
    cells: Sequence[Column],
    payload: Column,
    max_rows: int,
) -> DataFrame:
    samples = read_table(spark, source, "inference_samples")
    return group_into_requests(samples, "sample_id", cells, max_rows).select(
        "request_id",
        F.col("rows.sample_id").alias("sample_ids"),
        payload.alias("payload"),
    )


def request_payloads_split(
    spark: SparkSession, source: str, max_rows: int = MAX_REQUEST_ROWS
) -> DataFrame:
    """Batch inference samples into requests of up to ``max_rows`` rows, in split format (index, columns, data)."""
    return _build_payloads(
        spark, source, [sample_json_array()], split_payload(), max_rows
    )


def request_payloads_columns(
    spark: SparkSession, source: str, max_rows: int = MAX_REQUEST_ROWS
) -> DataFrame:
    """Batch inference samples into requests of up to ``max_rows`` rows, with one named list per feature."""
    return _build_payloads(spark, source, sample_cells(), columns_payload(), max_rows)


def request_payloads_rows(
    spark: SparkSession, source: str, max_rows: int = MAX_REQUEST_ROWS
) -> DataFrame:
    """Batch inference samples into requests of up to ``max_rows`` rows, each a plain feature matrix."""
    return _build_payloads(
        spark, source, [sample_json_array()], matrix_payload(), max_rows
    )


def score_table_through_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    responder: Responder | None = None,
    max_rows: int = MAX_REQUEST_ROWS,
) -> DataFrame:
    """Run a request/response scorer on the inference samples and write the results to ``endpoint_answers``.

    ``responder`` runs on the executors and maps a request body to a response body. It defaults to the
    latest wine model. Incomplete samples are quarantined instead of being sent.
    """
    responder = responder or model_responder(
        Registry.of(spark, source, target).latest(MODEL_NAME).model
    )
    samples = read_table(spark, source, "inference_samples")
    complete_df = filter_complete_samples(samples).select("sample_id", "features")
    predictions_df = score_by_requests(complete_df, responder, ["sample_id"], max_rows)
    table = Workspace.open(spark, target).table("endpoint_answers")
    table.replace(predictions_df.select("sample_id", PREDICTION_COLUMN))
    table.quarantine.replace(filter_incomplete_samples(samples))
    return table.read()


def _read_call_log(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_few_splits(
        read_table(spark, source, "endpoint_calls"), "call_id"
    )


def _deduplicate_calls(calls: DataFrame, condition: str) -> DataFrame:
    """Deduplicate the calls matching ``condition``, filtering first to avoid shuffling other calls' bodies."""
    return calls.where(condition).dropDuplicates(["call_id"])


def _read_successful_calls(spark: SparkSession, source: str) -> DataFrame:
    return _deduplicate_calls(_read_call_log(spark, source), "status_code = 200")


def align_endpoint_responses(spark: SparkSession, source: str) -> DataFrame:
    """Match each prediction from a successful call to its request row, and label it yes or no."""
    return explode_answered_calls(
        _read_successful_calls(spark, source), ["call_id"]
    ).select(
        "call_id",
        "row_pos",
        *MEASURES,
        F.col("is_red_number").alias("is_red"),
        to_yes_no(F.col("said_yes")).alias(PREDICTION_COLUMN),
    )


def failed_endpoint_calls(spark: SparkSession, source: str) -> DataFrame:
    """List the calls whose responses can't be matched to their request rows, with the failure reason."""
    failed_calls = validate_calls(read_table(spark, source, "endpoint_calls")).where(
        "reason IS NOT NULL"
    )
    # Deduplicate after the projection to avoid shuffling request and response bodies.
    return failed_calls.select(
        "call_id",
        "endpoint_name",
        "status_code",
        "request_rows",
        "response_rows",
        "reason",
    ).distinct()


def answer_failed_calls(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Score the parseable requests of failed calls with the latest model instead of resending them.

    Each row includes its call's failure ``reason``. The prediction is null if a feature is missing.
    """
    model = Registry.of(spark, source).latest(model_name).model
    failed_calls = _deduplicate_calls(
        validate_calls(_read_call_log(spark, source)),
        "reason IS NOT NULL AND request_rows > 0",
    )
    exploded_df = explode_requests(
        failed_calls, WINE_SIGNATURE.inputs.names, ["call_id", "reason"]
    )
    scored_df = with_predictions(WINE_SIGNATURE.enforce(exploded_df), model)
    return scored_df.select("call_id", "row_pos", "reason", PREDICTION_COLUMN)


def enforce_model_signature(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Enforce the model signature on all logged request rows, with the validation status in ``verdict``.

    The signature is read from the target's ``model_signature`` table, which is initialised with the
    wine model's signature on first use.
    """
    signature_table = Workspace.open(spark, target).table("model_signature")
    if not signature_table.exists():
        signature_table.create(
            create_local_df(
                spark, [{"signature": WINE_SIGNATURE.to_json()}], "signature string"
            )
        )
    signature = Signature.from_json(signature_table.read().first().signature)
    calls = _deduplicate_calls(
        _read_call_log(spark, source), "request_body IS NOT NULL"
    )
    exploded_df = explode_requests(
        parse_requests(calls), signature.inputs.names, ["call_id"]
    )
    has_null = " OR ".join(
        f"features.`{name}` IS NULL" for name in signature.column_names
    )
    status = (
        F.when(F.col("lacks_column"), "missing_column")
        .when(F.expr(has_null), "bad_value")
        .otherwise("ok")
    )
    return signature.enforce(exploded_df).select(
        "call_id", "row_pos", "features.*", status.alias("verdict")
    )


def compare_endpoint_with_model(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Rescore successful calls with the latest model and compute prediction agreement per endpoint."""
    model = Registry.of(spark, source).latest(model_name).model
    exploded_df = explode_answered_calls(
        _read_successful_calls(spark, source), ["endpoint_name"]
    )
    # Rows with a missing feature have a null prediction and are excluded from all counts.
    counts_df = (
        with_predictions(WINE_SIGNATURE.enforce(exploded_df), model)
        .groupBy("endpoint_name")
        .agg(
            F.count("prediction").alias("compared_rows"),
            F.expr("count_if(said_yes AND prediction)").alias("both_yes"),
            F.expr("count_if(NOT said_yes AND NOT prediction)").alias("both_no"),
            F.expr("count_if(said_yes AND NOT prediction)").alias("only_endpoint_yes"),
            F.expr("count_if(NOT said_yes AND prediction)").alias("only_model_yes"),
        )
    )
    return counts_df.where("compared_rows > 0").selectExpr(
        "*", "(both_yes + both_no) / compared_rows AS agreement"
    )


JOBS = (
    request_payloads_split,
    request_payloads_columns,
    request_payloads_rows,
    score_table_through_requests,
    align_endpoint_responses,
    failed_endpoint_calls,
    answer_failed_calls,
    enforce_model_signature,
    compare_endpoint_with_model,
)
