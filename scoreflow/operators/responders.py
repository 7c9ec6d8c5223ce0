"""Score rows through a *responder*: any function that maps a request body to a response body.

Requests use the split format described in :mod:`scoreflow.operators.requests`. The responder runs
on the executors, and may call a remote endpoint or compute predictions locally.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.labels import to_yes_no
from scoreflow.models.trees import BoostedTrees
from scoreflow.operators.requests import MAX_REQUEST_ROWS
from scoreflow.wine import JSON_NAMES, PREDICTION_COLUMN

Responder = Callable[[str], str]

_COLUMNS = list(JSON_NAMES.values())


def _build_request_body(json_rows: Sequence[str]) -> str:
    metadata_json = json.dumps(
        {"index": list(range(len(json_rows))), "columns": _COLUMNS},
        separators=(",", ":"),
    )
    return f'{metadata_json[:-1]},"data":[{",".join(json_rows)}]}}'


def _parse_predictions(response_body: str | None, row_count: int) -> np.ndarray:
    """Parse a response's predictions as booleans, treating non-zero numbers as true."""
    try:
        predictions = json.loads(response_body)["predictions"]
    except (TypeError, ValueError, KeyError):
        predictions = None
    has_expected_length = (
        isinstance(predictions, list) and len(predictions) == row_count
    )
    if not has_expected_length or {str, list, dict} & set(map(type, predictions)):
        raise ValueError(
            f"the response {response_body!r:.200} doesn't hold {row_count} predictions"
        )
    return np.array(predictions, bool)


def score_by_requests(
    df: DataFrame,
    responder: Responder,
    key_columns: Sequence[str],
    max_rows: int = MAX_REQUEST_ROWS,
) -> DataFrame:
    """Send the ``features`` of ``df`` to ``responder``, and match predictions to rows by position.

    The prediction column, ``request_id`` and ``row_pos`` replace ``features``. A request's id is
    built from the unique ``key_columns`` of its first row. Each task batches its own rows, so there
    is no shuffle and requests are full even when keys are sparse. A response without exactly one
    prediction per row fails the job, since none of its predictions can be trusted.
    """
    if max_rows < 1:
        raise ValueError("a request must be allowed at least one row")
    passthrough_schema = df.drop("features").schema

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), max_rows):
                request = batch.slice(start, max_rows)
                json_rows = request["line"].to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    {
                        **{name: request[name] for name in passthrough_schema.names},
                        PREDICTION_COLUMN: _parse_predictions(
                            responder(_build_request_body(json_rows)), len(json_rows)
                        ),
                        "request_id": pa.repeat(request["row_id"][0], len(json_rows)),
                        "row_pos": np.arange(len(json_rows), dtype=np.int32),
                    }
                )

    serialized = df.select(
        *passthrough_schema.names,
        F.concat_ws("-", *key_columns).alias("row_id"),
        F.expr("to_json(array(features.*)) AS line"),
    )
    output_schema = f"{passthrough_schema.toNullable().toDDL()}, {PREDICTION_COLUMN} boolean, request_id string, row_pos int"
    return serialized.mapInArrow(send_requests, output_schema).withColumn(
        PREDICTION_COLUMN, to_yes_no(F.col(PREDICTION_COLUMN))
    )


def model_responder(model: BoostedTrees) -> Responder:
    """Return a responder that scores requests with ``model``, as a serving endpoint would."""

    def respond(request_body: str) -> str:
        request = json.loads(request_body)
        column_indices = [request["columns"].index(name) for name in _COLUMNS]
        data = np.array(request["data"], dtype=object).reshape(
            -1, len(request["columns"])
        )
        margins = model.margins(data.T[column_indices].astype(float))
        return json.dumps(
            {"predictions": (margins > 0).tolist()}, separators=(",", ":")
        )

    return respond
