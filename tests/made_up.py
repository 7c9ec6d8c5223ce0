"""Small source tables with edge-case rows. All data, including the malformed values, is synthetic."""

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreflow.models.trees import BoostedTrees, Node
from scoreflow.wine import FEATURES, IS_RED, JSON_NAMES, MEASURES

START = datetime(2025, 3, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MEASURE_COLUMNS = dict.fromkeys(MEASURES, pa.string())
_NODE_TYPE = pa.struct(
    zip(Node._fields, [pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.float64()])
)
_WINE_SAMPLE_COLUMNS = {
    "sample_id": pa.int64(),
    **_MEASURE_COLUMNS,
    "quality": pa.string(),
}


def _string_columns(names: str) -> dict:
    return dict.fromkeys(names.split(), pa.string())


COLUMNS = {
    "white_wine": _WINE_SAMPLE_COLUMNS,
    "red_wine": _WINE_SAMPLE_COLUMNS,
    "inference_samples": {
        "sample_id": pa.int64(),
        **_MEASURE_COLUMNS,
        "is_red": pa.float64(),
    },
    "source_topic": {
        "record_offset": pa.int64(),
        "partition_no": pa.int32(),
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "topic": pa.string(),
        "record_ts": _TIMESTAMP_TYPE,
        "timestamp_type": pa.int32(),
    },
    "scored_wines": {
        "batch_id": pa.int64(),
        **_MEASURE_COLUMNS,
        "is_red": pa.float64(),
        "good_quality_prediction": pa.string(),
        "appended_at": _TIMESTAMP_TYPE,
    },
    "endpoint_calls": {
        "call_id": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "status_code": pa.int32(),
        **_string_columns("endpoint_name request_body response_body"),
    },
    "experiment_runs": {
        **_string_columns("run_id parent_run_id run_name"),
        "experiment_id": pa.int64(),
        "params": pa.map_(pa.string(), pa.string()),
        "metrics": pa.map_(pa.string(), pa.float64()),
        "start_time": _TIMESTAMP_TYPE,
    },
    "metric_log": {
        "entry_id": pa.int64(),
        **_string_columns("run_id metric_name"),
        "metric_value": pa.float64(),
        "logged_at": _TIMESTAMP_TYPE,
    },
    "model_versions": {
        **_string_columns("model_path model_name model_version run_id"),
        "base_score": pa.float64(),
        "trees": pa.list_(pa.list_(_NODE_TYPE)),
    },
    "serving_endpoints": {
        **_string_columns(
            "endpoint_name model_name model_version workload_size workload_type"
        ),
        "scale_to_zero": pa.bool_(),
        "team_tag": pa.string(),
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
        "props": pa.string(),
    },
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " 7.4 ",
        "\t7.4",
        "7.4\n",
        "NaN",
        "Infinity",
        "-inf",
        "n/a",
        "7,40",
        "7.4d",
        "0x1p3",
    ),
    *(
        "<0.01",
        "７.４",
        "1e3",
        "1E+400",
        "-999",
        "+.5",
        "5.",
        ".",
        "-0",
        "1.2.3",
        ":7",
        "7:",
        "[7]",
        "{7",
    ),
    'retest "B\\2";\tqué 🍷',
]
EDGE_CASE_GRADES = [
    None,
    "",
    " 7 ",
    "07",
    "+8",
    "-1",
    "10",
    "6.0",
    "6.5",
    "unrated",
    "1234567890",
    "7\n",
]
EDGE_CASE_FLAGS = [None, math.nan, math.inf, -math.inf, 0.5, 1.0]


def add_file(source: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to the source table ``table_name`` as a new Parquet file."""
    table_dir = source / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, pa.schema(COLUMNS[table_name]))
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, except the model registry, which uses ``versions()``."""
    for table_name in COLUMNS:
        add_file(
            folder,
            table_name,
            {"model_versions": versions(), **tables}.get(table_name, []),
        )
    return str(folder)


def write_deliveries(folder: Path, deliveries: list[dict]) -> tuple[str, str]:
    """Write each delivery as a CSV file in its colour's directory and return the white and red directory paths."""
    for colour in IS_RED:
        (folder / colour).mkdir(exist_ok=True)
    for file in deliveries:
        (folder / file["colour"] / f"{file['file_id']}_lab.csv").write_bytes(
            file["file_text"].encode()
        )
    return str(folder / "white"), str(folder / "red")


def make_stump(
    feature: str, threshold: float, left_value: float, right_value: float
) -> tuple[Node, ...]:
    return (
        Node(FEATURES.index(feature), threshold, 1, 2),
        Node(leaf_value=left_value),
        Node(leaf_value=right_value),
    )


def make_alcohol_model(threshold: float) -> BoostedTrees:
    """Build a model that predicts "yes" if and only if alcohol exceeds ``threshold``."""
    trees = (
        make_stump("alcohol", threshold, -2, 2),
        make_stump("ph", 3.2, 0.25, -0.25),
        (Node(leaf_value=0.125),),
    )
    return BoostedTrees(-0.5, trees)


def versions() -> list[dict]:
    """Return model registry rows. ``wine_model`` v10 (latest) predicts "yes" above 11% alcohol, v9 above 10%."""
    entries = [
        ("wine_model", "9", 10),
        ("wine_model", "10", 11),
        ("wine_model", "2", 12),
        ("Wine", "77", 9),
    ]
    return [
        {
            "model_path": f"models/{i}",
            "model_name": name,
            "model_version": version,
            "run_id": f"run{i}" if i < 3 else None,
            **make_alcohol_model(threshold).as_row(),
        }
        for i, (name, version, threshold) in enumerate(entries)
    ]


def wine(seed: int = 0, **changes) -> dict:
    """Generate a complete wine sample with string measurements, overriding any fields given in ``changes``."""
    rng = random.Random(seed)
    measures = {name: f"{rng.uniform(1, 6):.1f}" for name in MEASURES}
    return {
        **measures,
        "alcohol": f"{rng.uniform(9, 13):.1f}",
        "is_red": float(seed % 3 == 0),
        **changes,
    }


def make_event(seed: int = 0, **changes) -> bytes:
    payload = {
        JSON_NAMES.get(name, name): value
        for name, value in wine(seed, **changes).items()
    }
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=False).encode()


GOOD = make_event(alcohol="12.5")
POOR = make_event(alcohol="9.5")


def record(
    offset: int, value: bytes | None, key: bytes | None = None, **changes
) -> dict:
    return {
        "record_offset": offset,
        "partition_no": 0,
        "record_key": key,
        "record_value": value,
        "topic": "wine_events",
        "record_ts": START,
        "timestamp_type": 0,
        **changes,
    }


def make_request(
    wines: list[dict], columns: list[str] = list(JSON_NAMES.values())
) -> str:
    data = [[row.get(name.lower()) for name in columns] for row in wines]
    return json.dumps(
        {"index": list(range(len(wines))), "columns": columns, "data": data}
    )


def make_call(
    call_id: int,
    request_body: str | None,
    response_body: str | None,
    status: int | None = 200,
) -> dict:
    return {
        "call_id": call_id,
        "endpoint_name": "Tasting" if call_id % 2 else "tasting",
        "sent_at": START,
        "status_code": status,
        "request_body": request_body,
        "response_body": response_body,
    }


def _make_edge_case_wines() -> list[dict]:
    wines = [
        wine(i, **{MEASURES[i % 11]: text}) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    wines += [wine(i, is_red=flag) for i, flag in enumerate(EDGE_CASE_FLAGS)]
    return [*wines, dict.fromkeys(FEATURES), *map(wine, range(40)), *[wine(7)] * 40]


def _make_edge_case_records() -> list[dict]:
    timestamps = [
        "2025-03-01T00:00:00.250Z",
        "2025-03-02T02:00:00.000+02:00",
        "pending",
        None,
    ]
    payloads = [
        make_event(**row, processingTime=timestamps[i % 4])
        for i, row in enumerate(_make_edge_case_wines())
    ]
    payloads += (
        [GOOD] * 60
        + [None] * 6
        + [b"", b" \n", b"null", b"{}", b"[1]", b"\xff\xfe", GOOD[:-1]]
    )
    payloads += [
        GOOD + b" x",
        make_event(alcohol=12),
        make_event(is_red="1"),
        make_event(ph={"v": 3}),
        GOOD.lower(),
    ]
    keys = [None, b"", b"hot", b"hot", b"Hot", "qué".encode(), b"a", b"b", b"c"]
    rng = random.Random(1)
    return [
        record(
            (1 << 33) + 7 * i,
            payload,
            rng.choice(keys),
            partition_no=rng.choice([0, 0, 5, 63]),
            record_ts=START
            + timedelta(minutes=30 * rng.randrange(100), microseconds=-(i % 2)),
        )
        for i, payload in enumerate(payloads)
    ]


def _edge_case_calls() -> list[dict]:
    columns = list(JSON_NAMES.values())
    wines = [wine(i) for i in range(3)]
    response = '{"predictions":[true,0,-2.5]}'
    dirty_wines = _make_edge_case_wines()[: len(EDGE_CASE_TEXTS)]
    bodies = [
        (make_request(wines), response),
        (
            make_request(wines, columns[::-1] + ["lot", "alcohol"]),
            '{"predictions":[null,false,0.0]}',
        ),
        (make_request(wines, columns[1:]), response),
        (make_request(wines, [name.lower() for name in columns]), response),
        (make_request([wine(is_red="1"), wine(alcohol=12.5), wine(ph=True)]), response),
        (
            make_request(dirty_wines),
            json.dumps({"predictions": [1] * len(dirty_wines)}),
        ),
        (
            json.dumps({"columns": columns, "data": [[], ["7"], [[1], {"a": "b"}]]}),
            response,
        ),
        (make_request([]), '{"predictions":[]}'),
        *(
            (make_request(wines), bad)
            for bad in (
                None,
                "",
                response[:-3],
                response + "x",
                response.upper(),
                f"[{response}]",
            )
        ),
        *(
            (make_request(wines), f'{{"predictions":{bad}}}')
            for bad in ("[1]", '[1,"1",1]', "[1,[],1]", "1")
        ),
        *(
            (make_request(wines), response + suffix)
            for suffix in ('],"x":[', '],"x":[1,2')
        ),
        *(
            (make_request(wines) + suffix, response)
            for suffix in ('],"x":[', '],"x":[1,2')
        ),
        *(
            (bad, response)
            for bad in (
                None,
                "{}",
                make_request(wines)[:-9],
                '{"columns":[1],"data":[]}',
            )
        ),
        *(
            (f'{{"columns":["pH"],"data":{bad}}}', response)
            for bad in ("[null]", "[1]", '""', "null")
        ),
    ]
    calls = [make_call(i, *pair) for i, pair in enumerate(bodies)]
    calls += [
        make_call(100, make_request(wines), response, None),
        make_call(101, make_request(wines), response, 503),
    ]
    return calls + calls[:1] * 12 + calls[-1:]


def _edge_case_runs() -> tuple[list[dict], list[dict]]:
    rng = random.Random(2)
    aucs = [0.5, 0.75, 0.75, 0.9, math.nan, math.inf, None]
    runs = [
        {
            "run_id": f"run{i}",
            "experiment_id": rng.choice([1, 1, 1, -2, 1 << 40]) if i < 57 else i,
            "parent_run_id": rng.choice(
                [None, None, "run3", "run4", "RUN3", "deleted"]
            ),
            "run_name": rng.choice([None, "gb_search"]),
            "params": rng.choice(
                [None, {}, {"n_estimators": " 20", "max_depth": None}]
            ),
            "metrics": {"test_auc": 0.75 if i < 3 else rng.choice(aucs), "loss": 1.0},
            "start_time": START + timedelta(hours=rng.randrange(2)),
        }
        for i in range(60)
    ]
    for run, metrics in zip(runs[57:], [None, {}, {"Test_AUC": 1.0}]):
        run.update(metrics=metrics, parent_run_id="unmeasured")
    metric_log = [
        {
            "entry_id": i,
            "run_id": rng.choice(
                ["run5", "run5", "unknown", "run57", f"run{rng.randrange(60)}"]
            ),
            "metric_name": rng.choice(["test_auc", "test_auc", "Test_AUC", "loss"]),
            "metric_value": rng.choice(aucs[:-1]),
            "logged_at": START + timedelta(hours=rng.randrange(3)),
        }
        for i in range(200)
    ]
    return runs, metric_log + metric_log[:20]


def edge_case_tables() -> dict[str, list[dict]]:
    """Return source rows by table name, covering nulls, duplicates, ties, key skew and unparseable values."""
    wines = _make_edge_case_wines()
    grades = EDGE_CASE_GRADES + ["5", "7", "6"] * 40
    labelled_wines = [
        {**row, "sample_id": i, "quality": grades[i]}
        for i, row in enumerate(wines[::-1])
    ]
    scored_wines = [
        {
            **row,
            "batch_id": [0, 0, 1, 5][i % 4],
            "good_quality_prediction": ["yes", "no", "Yes"][i % 3],
            "appended_at": START + timedelta(microseconds=i % 5 // 3),
        }
        for i, row in enumerate(wines)
    ]
    endpoints = [
        dict(zip(COLUMNS["serving_endpoints"], row))
        for row in [
            ("wine_model_endpoint", "wine_model", "9", "Large", None, False, None),
            ("wine_endpoint", "Wine", "77", "Small", "CPU_SMALL", True, "cellar"),
            ("twin", "wine_model", "9", None, None, None, "cellar"),
            ("padded", "wine_model", "09", None, None, None, None),
            ("spare", None, None, None, None, None, None),
        ]
    ]
    numbers = [*EDGE_CASE_FLAGS, -0.0, 5e-324, 0.1 + 0.2, 2e23]
    events = [
        {
            "event_id": i // 2 - 3,
            "ts": datetime(1969 + i, 12, 31, 23, 59, 59, 999_999) if i else None,
            "user_id": (1 << 63) - 1 - i if i else None,
            "event_type": text,
            "value": numbers[i % len(numbers)],
            "props": '{"k": 7.40}' if i else None,
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    runs, metric_log = _edge_case_runs()
    return {
        "white_wine": labelled_wines,
        "red_wine": labelled_wines[5::2],
        "inference_samples": [
            {**row, "sample_id": 25 * i - 1_000} for i, row in enumerate(wines)
        ],
        "source_topic": _make_edge_case_records(),
        "scored_wines": scored_wines,
        "endpoint_calls": _edge_case_calls(),
        "experiment_runs": runs,
        "metric_log": metric_log,
        "serving_endpoints": endpoints,
        "events": events + events[:2],
    }
