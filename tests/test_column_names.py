"""Tests for column names that contain special characters or collide with internal columns."""

import pytest

from tablewright.features.encoding import encode_examples
from tablewright.models import trees
from tablewright.models.effects import fit_effects
from tablewright.operators import correlation, distributions, profile, wrangle

# (function, expected row count). x and y name numeric columns; c names a categorical column.
OPERATIONS = {
    "profile": (lambda df, x, y, c: profile.quartile_profile(df, [x, y], by=[c]), 6),
    "pairs": (lambda df, x, y, c: distributions.pair_counts(df, [x, y], bins=1), 3),
    "ranking": (lambda df, x, y, c: correlation.rank_by_correlation(df, [x], y), 1),
    "fill": (lambda df, x, y, c: wrangle.fill_numeric(df), 60),
    "share": (lambda df, x, y, c: wrangle.with_share_of_group(df, x, c, "share"), 60),
    "encoding": (lambda df, x, y, c: encode_examples(df, "id", [c], [x], y), 60),
    "effects": (lambda df, x, y, c: fit_effects(df, c, [x], y).transform(df), 60),
    "tree": (
        lambda df, x, y, c: trees.fit_tree(df, [x], y, max_depth=1).transform(df),
        60,
    ),
}


@pytest.mark.parametrize(
    "names", [("a.b", "it's y", "c.d e"), ("value", "position", "count")]
)
@pytest.mark.parametrize("operation", OPERATIONS)
def test_operators_handle_special_characters_and_name_collisions(
    spark, operation, names
):
    df = (
        spark.range(60)
        .selectExpr("id", "sin(id)", "cos(id)", "string(id % 3)")
        .toDF("id", *names)
    )
    transform, expected_count = OPERATIONS[operation]
    assert len(transform(df, *names).collect()) == expected_count
