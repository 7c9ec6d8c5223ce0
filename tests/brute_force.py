"""Brute-force Python reference implementations of the library's Spark computations."""

import json
import math
import re
from datetime import datetime

from scoreflow.wine import FEATURES, IS_RED, JSON_NAMES, MEASURES

_JSON_WHITESPACE = " \t\r\n"


class JsonNumber(str):
    """A JSON number, preserved as its raw text."""


def numeric(text: str | None) -> float | None:
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if text is None or not re.fullmatch(pattern, text.strip(" ")):
        return None
    return float(text) if math.isfinite(float(text)) else None


def whole(text: str | None) -> int | None:
    return (
        int(text)
        if text and re.fullmatch(r"[+-]?[0-9]{1,9}", text.strip(" "))
        else None
    )


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not standard JSON")


_DECODER = json.JSONDecoder(
    parse_float=JsonNumber, parse_int=JsonNumber, parse_constant=_reject_constant
)


def parse_json_fields(payload: bytes | None) -> dict[str, tuple[object, str]] | None:
    """Return the value and raw text of each top-level field, or None if not a single JSON object."""
    try:
        text = payload.decode()
        if not isinstance(_DECODER.decode(text), dict):
            return None
    except (AttributeError, ValueError):
        return None
    fields = {}
    remaining = text.lstrip(_JSON_WHITESPACE)[1:]
    while (remaining := remaining.lstrip(_JSON_WHITESPACE + ","))[0] != "}":
        name, end = _DECODER.raw_decode(remaining)
        remaining = remaining[end:].lstrip(_JSON_WHITESPACE + ":")
        value, end = _DECODER.raw_decode(remaining)
        fields[name], remaining = (value, remaining[:end]), remaining[end:]
    return fields


def json_type(value) -> str:
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "null")


def _parse_timestamp(text) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:[0-5]\d)"
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except (TypeError, ValueError):
        return None


def decode_event(payload: bytes | None) -> dict:
    fields = parse_json_fields(payload) or {}
    row = {}
    for name in MEASURES:
        value, text = fields.get(JSON_NAMES[name], (None, None))
        row[name] = (
            None if value is None else str(value) if isinstance(value, str) else text
        )
    is_red, _ = fields.get("is_red", (None, None))
    row["is_red"] = float(is_red) if isinstance(is_red, JsonNumber) else None
    row["processing_time"] = _parse_timestamp(
        fields.get("processingTime", (None, None))[0]
    )
    return row


def features(row: dict) -> list[float | None]:
    """Return the numeric feature vector for a row whose measures are strings."""
    is_red = row["is_red"]
    return [
        *(numeric(row[name]) for name in MEASURES),
        numeric(None if is_red is None else repr(is_red)),
    ]


def rejection_reason(payload: bytes | None) -> tuple[str, str | None] | None:
    if not (payload or b"").strip(_JSON_WHITESPACE.encode()):
        return "empty", None
    fields = parse_json_fields(payload)
    if fields is None:
        return "malformed", None
    for name in JSON_NAMES.values():
        if fields.get(name, (None,))[0] is None:
            return "missing_feature", name
    feature_values = features(decode_event(payload))
    return (
        ("bad_feature", JSON_NAMES[FEATURES[feature_values.index(None)]])
        if None in feature_values
        else None
    )


def parse_data_lines(file_text: str) -> list[list[str | None]]:
    """Parse each data line of an input CSV file into 12 fields."""
    lines = [
        line
        for line in re.split(r"\r?\n", file_text.removeprefix("\ufeff"))
        if line.strip(" ")
    ]
    rows = [re.findall(r'(?:"([^"]*)"|([^;]*));', line + ";") for line in lines[1:]]
    return [
        ([quoted or unquoted or None for quoted, unquoted in row] + [None] * 12)[:12]
        for row in rows
    ]


def parse_deliveries(deliveries: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (file, dict(zip((*MEASURES, "quality"), fields)))
        for file in deliveries
        for fields in parse_data_lines(file["file_text"])
    ]


def parse_labelled_lines(deliveries: list[dict]) -> list[dict]:
    rows = []
    for file, line in parse_deliveries(deliveries):
        feature_values = features({**line, "is_red": IS_RED[file["colour"]]})
        quality = whole(line["quality"])
        if None not in feature_values and quality is not None:
            rows.append(
                {
                    "file_id": file["file_id"],
                    **dict(zip(FEATURES, feature_values)),
                    "label": quality >= 7,
                }
            )
    return rows


def find_leaf(tree, sample) -> int:
    node_no = 0
    while (node := tree[node_no]).leaf_value is None:
        node_no = (
            node.left_node
            if sample[node.feature] <= node.threshold
            else node.right_node
        )
    return node_no


def margin(model, sample) -> float:
    return model.base_score + sum(
        tree[find_leaf(tree, sample)].leaf_value for tree in model.trees
    )


def logistic(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def auc(scores_and_labels) -> float | None:
    pairs = list(scores_and_labels)
    positives = [score for score, label in pairs if label]
    negatives = [score for score, label in pairs if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def _newton_step(indices, labels, margins) -> float:
    probabilities = [logistic(margins[i]) for i in indices]
    hessian = sum(p * (1 - p) for p in probabilities)
    return (
        sum(labels[i] - p for i, p in zip(indices, probabilities)) / hessian
        if hessian
        else 0.0
    )


def _split_into_leaves(indices, samples, residuals, depth: int) -> list[list[int]]:
    """Greedily split ``indices`` by squared error reduction, trying every value of every feature."""

    def node_score(node_indices) -> float:
        return sum(residuals[i] for i in node_indices) ** 2 / len(node_indices)

    best_score, best_split = node_score(indices) + 1e-12, None
    for feature in range(len(samples[0]) if depth else 0):
        for threshold in sorted({samples[i][feature] for i in indices})[:-1]:
            left = [i for i in indices if samples[i][feature] <= threshold]
            right = [i for i in indices if samples[i][feature] > threshold]
            if node_score(left) + node_score(right) > best_score:
                best_score, best_split = node_score(left) + node_score(right) + 1e-12, (
                    left,
                    right,
                )
    if best_split is None:
        return [indices]
    return [
        indices
        for child in best_split
        for indices in _split_into_leaves(child, samples, residuals, depth - 1)
    ]


def boosted_stages(
    samples, labels, trees: int, depth: int, rate: float
) -> list[list[float]]:
    """Run standard gradient boosting and return the training margins initially and after each tree."""
    margins = [math.log(sum(labels) / (len(labels) - sum(labels)))] * len(labels)
    stages = [list(margins)]
    for _ in range(trees):
        residuals = [
            label - logistic(log_odds) for label, log_odds in zip(labels, margins)
        ]
        for indices in _split_into_leaves(
            list(range(len(labels))), samples, residuals, depth
        ):
            step = rate * _newton_step(indices, labels, margins)
            for i in indices:
                margins[i] += step
        stages.append(list(margins))
    return stages


def boosted_margins(
    samples, labels, trees: int, depth: int, rate: float
) -> list[float]:
    return boosted_stages(samples, labels, trees, depth, rate)[-1]


def refitted_leaves(model, samples, labels, rate: float) -> list[dict]:
    margins = [model.base_score] * len(samples)
    result = []
    for tree_no, tree in enumerate(model.trees):
        leaf_assignments = [find_leaf(tree, sample) for sample in samples]
        for node_no, node in enumerate(tree):
            if node.leaf_value is None:
                continue
            indices = [
                i for i, leaf_no in enumerate(leaf_assignments) if leaf_no == node_no
            ]
            step = rate * _newton_step(indices, labels, margins)
            for i in indices:
                margins[i] += step
            result.append(
                dict(
                    tree_no=tree_no,
                    node_no=node_no,
                    leaf_rows=len(indices),
                    leaf_value=step,
                )
            )
    return result
