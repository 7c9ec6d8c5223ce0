"""Tests for joining predictions with quality grades that arrive earlier, later or not at all."""

import pytest

from scoreflow.plans.stages import match_grades
from scoreflow.session import create_local_df
from scoreflow.wine import MEASURES
from tests import made_up
from tests.crashes import crash_after_writing

KEY_SCHEMA = "colour string, sample_id bigint"


@pytest.mark.parametrize("crashes", [False, True])
def test_join_handles_either_arrival_order_and_includes_unmatched_rows(
    spark, workspace, empty, crashes
):
    samples, grades, matches = map(workspace.table, ("samples", "grades", "matches"))

    def append_and_match(
        alcohols: dict[tuple[str, int], str], qualities: dict[tuple[str, int], str]
    ) -> dict:
        sample_rows = [
            made_up.wine(colour=colour, sample_id=id_, alcohol=text)
            for (colour, id_), text in alcohols.items()
        ]
        grade_rows = [
            {"colour": colour, "sample_id": id_, "quality": text}
            for (colour, id_), text in qualities.items()
        ]
        samples.append(
            create_local_df(
                spark,
                sample_rows,
                f"{KEY_SCHEMA}, {' string, '.join(MEASURES)} string, is_red double",
            )
        )
        grades.append(
            create_local_df(spark, grade_rows, f"{KEY_SCHEMA}, quality string")
        )
        table_args = (
            samples.name,
            grades.name,
            f"{empty}/model_versions.parquet",
            matches.name,
        )
        if crashes:
            with crash_after_writing("matches_changes"):
                match_grades(spark, *table_args, workspace.checkpoint("matches"))
        match_grades(spark, *table_args, workspace.checkpoint("matches"))
        outcomes = {
            (row.colour, row.sample_id): row.outcome for row in matches.read().collect()
        }
        assert len(outcomes) == matches.read().count()
        return outcomes

    first_outcomes = append_and_match(
        {
            ("white", 1): "12.5",
            ("white", 2): "9",
            ("white", 3): "n/a",
            ("white", 4): "n/a",
        },
        {("red", 1): "5", ("white", 2): " 6 ", ("red", 2): "unrated"},
    )
    assert first_outcomes == {
        ("white", 1): "ungraded",
        ("white", 2): "right",
        ("red", 1): "unscored",
    }
    second_outcomes = append_and_match(
        {("red", 1): "12.5", ("red", 2): "9"},
        {("white", 1): "07", ("white", 3): "8", ("white", 4): ""},
    )
    assert second_outcomes == {
        ("white", 1): "right",
        ("white", 2): "right",
        ("white", 3): "unscored",
        ("red", 1): "wrong",
        ("red", 2): "ungraded",
    }
